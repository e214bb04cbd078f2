"""Repeated lines removed across texts by an exact set-similarity join.

A line is a set of words.  All sets list their words from the rarest to the
most frequent; two similar sets must then share a word among the first few of
each.  Lines that share such a word and whose lengths and places allow enough
common words are compared in full, and a line is removed if it is similar to
an earlier one.  For each of its rare words, every line is first compared with
the earliest line that shares it and with the last one before it, which settles
groups of near copies without pairing them all; only lines still without a match
are compared with all earlier ones, the likeliest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnpulse.llm.shared_tables import written

LIKE_PERCENT = 80

WORD_BUCKETS = 1 << 18
"""Words are counted in this many buckets; a word is as rare as its bucket."""

LINE_BUCKETS = 1 << 20

HOT_SHARE, HOT_PARTS = 1000, 64
"""Lines that share a word with more than one in HOT_SHARE of all words are first compared in so many parts."""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def word_rarity(docs: DataFrame) -> tuple[Column, int]:
    """For each bucket of words, the bits that its count takes; and the number of words."""
    words = docs.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(WORD_BUCKETS - 1).alias("bucket")).agg(F.count("*").alias("n")).collect()
    bits = {row["bucket"]: row["n"].bit_length() for row in counts}
    table = ",".join(str(bits.get(bucket, 0)) for bucket in range(WORD_BUCKETS))
    return F.split(F.lit(table), ",").cast("array<bigint>"), sum(row["n"] for row in counts)


def _ranked(line: Column, rarity: Column) -> Column:
    """Distinct words of a line as numbers that sort from the rarest word on.

    The upper six bits hold the rarity, the others the word's hash.
    """

    def number(h: Column) -> Column:
        return F.shiftleft(F.get(rarity, h.bitwiseAND(WORD_BUCKETS - 1).cast("int")), 57).bitwiseOR(F.shiftrightunsigned(h, 7))

    hashes = F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word)))
    return F.sort_array(F.transform(hashes, number))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words")).where("trim(words) <> ''")


def _parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words falls on it."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


PARITIES = ("parity_half", "parity_all")


def _parities(words: Column) -> list[Column]:
    """Parity bits of about half of a line's words, and of all."""
    half = F.filter(words, lambda w: w.bitwiseAND(64) == 0)
    return [_parity(half).alias("parity_half"), _parity(words).alias("parity_all")]


def _unlike(other: str) -> Column:
    """Parity bits in which two lines differ, counted for each half of the words."""
    half, every = (F.col(c).bitwiseXOR(F.col(f"{other}_{c}")) for c in PARITIES)
    return F.bit_count(half) + F.bit_count(every.bitwiseXOR(half))


def _needed(n: Column, m: Column, percent: int) -> Column:
    """How many words lines of n and m words must share to be similar."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def _few_differ(unlike: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether two lines may be similar if their parities differ in this many bits.

    Each word that only one of the sets holds changes one parity bit, so the
    sets differ in at least as many words as their parities in bits.
    """
    return unlike <= n + m - 2 * _needed(n, m, percent)


def _posted(size: Column, place: Column, settled: Column) -> Column:
    """A line's size, a word's place in it, and whether the line needs no more partners (0 or 1), as one long."""
    return F.shiftleft(size.cast("long"), 32) + F.shiftleft(place.cast("long"), 1) + settled


def _before(other: str) -> Column:
    """Whether the line that a line is paired with comes before it."""
    doc_id, line = F.col(f"{other}_doc_id"), F.col(f"{other}_line")
    return (doc_id < F.col("doc_id")) | (doc_id == F.col("doc_id")) & (line < F.col("line"))


def _may_match(other: str, percent: int, rarest: bool) -> Column:
    """Length, positional and parity filter for two lines that share a posted word.

    If only the ``rarest`` word that they share has to pass, no word before it
    counts as shared.

    A settled line is held to more words than it has.  Said so, the condition
    needs both lines, and a join of postings with themselves shuffles them once.
    """
    n, m = (F.shiftright(c, 32) for c in ("posted", f"{other}_posted"))
    i, j = (F.shiftright(F.col(c).bitwiseAND((1 << 32) - 1), 1) for c in ("posted", f"{other}_posted"))
    lengths = (n * 100 >= m * percent) & (m * 100 >= n * percent)
    needed = _needed(n, m, percent) + F.col("posted").bitwiseAND(1) * (n + m)
    places = (F.least(n - i, m - j) >= needed) & (i + j <= n + m - 2 * needed) if rarest else F.least(i, j) + F.least(n - i, m - j) >= needed
    return lengths & places & _few_differ(_unlike(other), n, m, percent)


PAIR = ("doc_id", "line", "first_doc_id", "first_line")


def _in_pairs(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lines that are in pairs, and few others.

    The list of which to take holds buckets of lines, so its size is bounded
    however many pairs there are.
    """
    bucket = lambda doc, line: F.pmod(F.xxhash64(doc, line), F.lit(LINE_BUCKETS)).cast("int")
    ends = pairs.select(F.explode(F.array(bucket("doc_id", "line"), bucket("first_doc_id", "first_line"))).alias("bucket")).distinct()
    return lines.withColumn("bucket", bucket("doc_id", "line")).join(F.broadcast(ends), "bucket", "left_semi").drop("bucket")


def _similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Lines similar to an earlier line that they are paired with.

    Each line is compared with the likeliest first, and only if that fails with
    the others.  Their words are read again from the texts.
    """
    sets = written(_in_pairs(_lines(docs), pairs).select("doc_id", "line", F.array_distinct(_words(F.col("words"))).alias("words")), "line-sets")

    def confirmed(some: DataFrame) -> DataFrame:
        chosen = _in_pairs(sets, some)
        both = some.join(chosen.toDF("first_doc_id", "first_line", "first_words"), ["first_doc_id", "first_line"]).join(chosen, ["doc_id", "line"])
        both = both.withColumn("shared", F.size(F.array_intersect("words", "first_words")))
        like = F.col("shared") * 100 >= (F.size("words") + F.size("first_words") - F.col("shared")) * percent
        return written(both.where(like).select("doc_id", "line").distinct(), "matched-lines")

    likeliest = pairs.groupBy("doc_id", "line").agg(F.min(F.struct("unlike", "first_doc_id", "first_line")).alias("first")).select("doc_id", "line", "first.first_doc_id", "first.first_line")
    matched = confirmed(likeliest)
    others = pairs.select(*PAIR).join(likeliest, [*PAIR], "left_anti").join(matched, ["doc_id", "line"], "left_anti")
    return matched.union(confirmed(others))


def repeated_lines(docs: DataFrame, percent: int = LIKE_PERCENT) -> DataFrame:
    """Lines (``doc_id``, ``line`` from 0) that are similar to an earlier one.

    Earlier means a smaller doc_id, or the same and a smaller line number,
    whether or not the earlier line is itself removed.  Similar means that the
    sets of space-separated words share at least ``percent`` of their union.
    Lines without words match nothing.
    """
    rarity, n_words = word_rarity(docs)
    ranked = _lines(docs).select("doc_id", "line", _ranked(F.col("words"), rarity).alias("words")).withColumn("size", F.size("words"))
    prefix = F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)).cast("int") + 1
    # Two hashes with different starts, 128 bits together, stand for a set of words.
    whole = [F.xxhash64(F.lit(n), "words").alias(f"whole_{n}") for n in range(2)]
    same = ["whole_0", "whole_1"]
    heads = written(ranked.select("doc_id", "line", *whole, "size", *_parities(F.col("words")), F.slice("words", F.lit(1), prefix).alias("words")), "line-heads")

    # Lines with one set of words: all but the earliest are repeats, and only the earliest goes on.
    earliest = heads.groupBy(*same).agg(F.min(F.struct("doc_id", "line", "size", *PARITIES, "words")).alias("line"), F.count("*").alias("n"))
    earliest = written(earliest.select(*same, "n", "line.*"), "distinct-lines")
    copied = earliest.where("n > 1").select(*same, F.col("doc_id").alias("first_doc_id"), F.col("line").alias("first_line"))
    copies = heads.select("doc_id", "line", *same).join(copied, same).where("doc_id <> first_doc_id or line <> first_line").select("doc_id", "line")

    columns = ("doc_id", "line", *PARITIES, "posted")
    frequent = F.shiftrightunsigned("word", 57) >= max(1, n_words // HOT_SHARE).bit_length()
    part = F.when(frequent, F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(F.lit(0)).cast("int")
    by_word = Window.partitionBy("word", "part").orderBy("doc_id", "line")
    # The rarest word that two similar lines of one length share is among these.
    soonest = F.slice("words", F.lit(1), F.col("size") - F.ceil(F.col("size") * 2 * percent / F.lit(100 + percent)).cast("int") + 1)
    listed = earliest.select("doc_id", "line", "size", *PARITIES, F.posexplode(soonest).alias("place", "word"))
    listed = listed.select("word", part.alias("part"), "doc_id", "line", *PARITIES, _posted(F.col("size"), F.col("place"), F.lit(0)).alias("posted"))
    nearest = listed.select(*columns, F.first(F.struct(*columns)).over(by_word).alias("first"), F.lag(F.struct(*columns)).over(by_word).alias("last"))
    nearest = nearest.select(*columns, *(F.col(f"{other}.{c}").alias(f"{other}_{c}") for other in ("first", "last") for c in columns))
    likely = {other: _before(other) & _may_match(other, percent, rarest=False) for other in ("first", "last")}
    partners = F.array(*(F.when(may, F.struct(F.col(f"{other}_doc_id").alias("first_doc_id"), F.col(f"{other}_line").alias("first_line"), _unlike(other).alias("unlike"))) for other, may in likely.items()))
    pairs = nearest.where(likely["first"] | likely["last"]).select("doc_id", "line", F.explode(partners).alias("partner")).where("partner is not null")
    matched = _similar(written(pairs.select("doc_id", "line", "partner.*").distinct(), "line-pairs"), docs, percent)

    settled = earliest.join(matched.withColumn("settled", F.lit(1)), ["doc_id", "line"], "left")
    listed = settled.select("doc_id", "line", "size", *PARITIES, F.coalesce("settled", F.lit(0)).alias("settled"), F.posexplode("words").alias("place", "word"))
    listed = listed.select("word", "doc_id", "line", *PARITIES, _posted(F.col("size"), F.col("place"), F.col("settled")).alias("posted"))
    both = listed.alias("own").join(listed.alias("first"), "word").select(*(f"own.{c}" for c in columns), *(F.col(f"first.{c}").alias(f"first_{c}") for c in columns))
    rest = both.where(_before("first") & _may_match("first", percent, rarest=True)).select(*PAIR, _unlike("first").alias("unlike"))
    return copies.union(matched).union(_similar(written(rest.distinct(), "line-pairs"), docs, percent))


def _removed_by_doc(removed: DataFrame) -> DataFrame:
    """For each document its ``removed_lines``, and 64 at a time as the bits of longs in ``blocks``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line").bitwiseAND(63))
    blocks = removed.groupBy(F.col("doc_id").alias("of_doc"), F.shiftright("line", 6).alias("block")).agg(F.bit_or(bit).alias("bits"), F.collect_set("line").alias("lines"))
    whole = blocks.groupBy("of_doc").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("bits"), F.max("block").alias("last"), F.sort_array(F.flatten(F.collect_list("lines"))).alias("removed_lines"))
    every = F.transform(F.sequence(F.lit(0), "last"), lambda block: F.coalesce(F.try_element_at("bits", block), F.lit(0).cast("long")))
    return whole.select("of_doc", "removed_lines", every.alias("blocks"))


def remove_repeated_lines(docs: DataFrame, percent: int = LIKE_PERCENT) -> DataFrame:
    """Docs with the repeated lines taken out of ``text``, and their numbers in ``removed_lines``.

    Null and empty texts stay as they are, and so do lines without words and
    rows without a doc_id;
    a text that loses all its lines becomes empty.  Rows that repeat a doc_id
    lose the same line numbers.  A column of docs named ``removed_lines`` is
    replaced.
    """
    own = docs.drop("removed_lines")
    removed = _removed_by_doc(repeated_lines(own.select("doc_id", "text"), percent))
    joined = own.join(removed, F.col("doc_id") == F.col("of_doc"), "left")
    # Looking lines up by bit keeps texts of very many lines from taking time by the square of their number.
    is_removed = lambda i: F.get("blocks", F.shiftright(i, 6)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i.bitwiseAND(63))) != 0
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(is_removed(i), F.lit(False)))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else c for c in own.columns), F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier one."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
