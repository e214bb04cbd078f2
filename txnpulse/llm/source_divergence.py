"""Compare the vocabularies of a corpus's sources, language by language.

Every source gets a smoothed share for each common term of its language, in
whole billionths.  The audit lists how far each source is from each other one,
and which terms it uses more than its language does.

Comparing all sources term by term would repeat the same work for terms that
are spread alike.  So a term's sources and shares, ordered by source, become a
path in a frequent-pattern tree, whose nodes count the terms that pass through
them.  What two sources have in common is then worked out once for a node and
each of its ancestors, and multiplied by that count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnpulse.llm.shared_tables import written
from txnpulse.llm.words import WordKind, hash_words, mix, text_slices, word_spans

LETTERS = WordKind([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], fold_case=True)
"""Runs of ASCII letters and all characters outside ASCII, A-Z read as a-z."""

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
WHOLE = 1_000_000_000


def _words_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words between these bytes, A-Z as a-z."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    found = np.where((found >= 65) & (found <= 90), found + 32, found).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(found)).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group = batch.column("group").dictionary_encode()
        codes = group.indices.to_numpy().astype(np.uint64)
        for first, _, data, offsets in text_slices(batch.column("text"), 8 << 20):
            starts, ends = word_spans(data, offsets, LETTERS)
            if not len(starts):
                continue
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            keys = mix(hash_words(data, starts, ends, LETTERS) + codes[first + text] * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(keys, kind="stable")
            keys, text = keys[order], text[order]
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
            new_text = new_key | np.concatenate([[True], text[1:] != text[:-1]])
            at = np.flatnonzero(new_key)
            yield pa.RecordBatch.from_arrays([
                group.dictionary.take(group.indices.take(pa.array(first + text[at]))), _words_at(data, starts[order[at]], ends[order[at]]),
                pa.array(np.diff(np.append(at, len(keys)))), pa.array(np.add.reduceat(new_text.astype(np.int64), at))],
                names=["group", "term", "count", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each (``lang``, ``source``), and in how many of its documents."""
    grouped = docs.select(F.struct("lang", "source").alias("group"), "text")
    # Groups travel as one text, so that Python handles them as a single dictionary.
    packed = grouped.select(F.to_json("group").alias("group"), "text")
    counted = packed.mapInArrow(_count_terms, "group string, term string, count bigint, documents bigint")
    summed = counted.groupBy("group", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    own = F.from_json("group", "lang string, source string")
    return summed.withColumn("group", own).select("group.*", "term", "count", "documents")


def _share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """A term's smoothed share in billionths, from 1; null if the language has no common terms."""
    above = (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)") + SMOOTHING
    below = F.nullif(F.col(total) + SMOOTHING * F.col(terms), F.lit(0))
    return F.call_function("div", above * F.lit(WHOLE).cast("decimal(10,0)"), below.cast("decimal(20,0)")) + 1


def _tree(langs: np.ndarray, ends: np.ndarray, steps: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes of the tree of these paths: each one's step, parent (-1 for none) and number of terms.

    Neighbouring paths share the nodes of their common beginning, which is
    most sharing if paths are sorted.
    """
    starts, sizes = ends[:-1], np.diff(ends)
    row, above = np.arange(len(sizes)), -1 - langs
    nodes, count = [], 0
    for depth in range(int(sizes.max(initial=0))):
        deep = sizes[row] > depth
        row, above = row[deep], above[deep]
        at = starts[row] + depth
        new = np.concatenate([[True], (above[1:] != above[:-1]) | (steps[at[1:]] != steps[at[:-1]]).any(axis=1)])
        first = np.flatnonzero(new)
        nodes.append((at[first], np.maximum(above[first], -1), np.add.reduceat(terms[row], first)))
        above = count + np.cumsum(new) - 1
        count += len(first)
    return tuple(np.concatenate(part) for part in zip(*nodes)) if nodes else (np.zeros(0, np.int64),) * 3


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sources: what counting each on its own gets wrong about the terms that both use."""
    for batch in batches:
        path, lang = batch.column("path"), batch.column("lang").dictionary_encode()
        flat = path.flatten()
        sources = flat.field("source").dictionary_encode()
        source, share, rest = sources.indices.to_numpy().astype(np.int64), *(flat.field(name).to_numpy() for name in ("share", "rest"))
        langs, ends = lang.indices.to_numpy().astype(np.int64), path.offsets.to_numpy().astype(np.int64)
        step, parent, terms = _tree(langs, ends - ends[0], np.stack([source, share], axis=1), batch.column("terms").to_numpy())
        own_lang = np.repeat(langs, np.diff(ends))[step]
        node, above = np.arange(len(step)), parent
        while len(node := node[(up := above >= 0)]):
            above = above[up]
            a, b = step[above], step[node]
            both = np.abs(share[a] - share[b]) - np.abs(share[a] - rest[b]) - np.abs(rest[a] - share[b]) + np.abs(rest[a] - rest[b])
            pairs, where = np.unique((own_lang[node] * len(sources.dictionary) + source[a]) * len(sources.dictionary) + source[b], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, where, both * terms[node])
            left, right = np.divmod(pairs, len(sources.dictionary))
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(left // len(sources.dictionary))), sources.dictionary.take(pa.array(left % len(sources.dictionary))),
                sources.dictionary.take(pa.array(right)), pa.array(sums)], names=["lang", "source", "item", "value"])
            above = parent[above]


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed differences of shares between each source and each other one of its language.

    Starts from the terms that neither source uses, as if that were all of
    them, adds what each source's own terms change, and then mends the terms
    that both use.
    """
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other"))
    apart = F.abs(F.col("rest") - F.col("other"))
    unused = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", F.coalesce(F.col("terms") * apart, F.lit(0)).alias("value"))
    alike = shares.groupBy("lang", "source", "share", "rest").agg(F.count("*").alias("n"))
    alone = alike.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (F.abs(F.col("share") - F.col("other")) - apart)).alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "rest"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("terms"))
    common = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        _common_terms, "lang string, source string, item string, value bigint")
    common = common.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    one_way = alone.union(common)
    both_ways = one_way.union(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return unused.union(both_ways).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ, as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Only terms in at least ``min_documents`` documents of a language count.
    Part ``pair`` has each other source of the language and the sum of the
    differences between both sources' shares, largest first.  Part ``term`` has
    the ``top_terms`` terms of the source whose shares exceed those of the
    whole language most.  Equal values are ranked by item.

    Null texts, languages and sources are read as empty; a source without terms
    is compared by smoothing alone, and a language without common terms gives
    values of 0.  Repeated rows count each time.  Other columns are ignored.
    An empty table gives no rows.
    """
    own = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms = term_counts(own).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("sources"))
    common = written(terms.where(F.col("documents") >= min_documents).select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.*"), "common-terms")

    vocabulary = common.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = common.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = own.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = written(sizes.na.fill(0).withColumn("rest", _share(F.lit(0))), "source-sizes")

    shares = common.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "rest", _share("count").alias("share"), "count", "terms", "lang_total")
    pairs = _pair_distances(groups, shares)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    overall = common.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    raised = shares.join(overall, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - _share("lang_count", "lang_total")).alias("value"))
    raised = raised.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return ranked.union(raised)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The differences between all sources of the documents, per language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
