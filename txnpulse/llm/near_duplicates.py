"""Near-duplicate texts by MinHash signatures, confirmed on their full shingle sets.

Texts with equal shingle sets form a class, and one text of each class goes on.
Its signature holds the minima of many universal hashes; signatures that agree
in a whole band share a bucket.  In each bucket all texts are first compared
with the smallest id, which joins groups of copies without pairing their
members.  What is left apart is then compared across the groups found, where
the parity bits of two sets show that they may differ in few enough shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.llm.graph_components import components
from txnpulse.llm.shared_tables import written
from txnpulse.llm.words import SPACED, mix, text_slices, words_by_text

LIKE_PERCENT = 80
SHINGLE_WORDS = 5

BANDS, BAND_ROWS = 48, 6
"""Texts that share 80 % of their shingles miss every band once in two million pairs."""

SIGNATURE_SLACK = 0.14
"""How far below the asked similarity a signature may estimate it: six standard errors."""

ID_BUCKETS = 1 << 20

PARITY_LONGS = 16
"""Each set has so many times 64 bits, each telling whether an odd number of its shingles falls on it."""

_rng = np.random.default_rng(4_211)
_FACTORS = (_rng.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))
_TERMS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than a shingle has all of them as its only one.
    """
    words, bounds = words_by_text(data, offsets, SPACED)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), np.where(count >= size, count - size + 1, np.minimum(count, 1)))
    first = bounds[text] + np.arange(len(text)) - np.searchsorted(text, text)
    hashes = np.zeros(len(text), dtype=np.uint64)
    for step in range(size):
        at = first + step
        inside = at < bounds[text + 1]
        hashes = np.where(inside, mix(hashes + np.uint64(step + 1)) + words[np.minimum(at, len(words) - 1)], hashes) if len(words) else hashes
    hashes = mix(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of all hash functions over each non-empty set, one row for each set."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(_FACTORS), len(bounds) - 1), dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(full):
        values = np.empty_like(short)
        for n, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            np.multiply(short, factor, out=values)
            np.add(values, term, out=values)
            out[n, full] = np.minimum.reduceat(values, bounds[full])
    return np.ascontiguousarray(out.T)


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Parity bits of each set, one row of longs for each.

    A shingle that only one of two sets holds changes one bit, so the sets
    differ in at least as many shingles as their parities in bits.
    """
    width = 64 * PARITY_LONGS
    hits = np.zeros((len(bounds) - 1) * width, dtype=np.uint8)
    np.add.at(hits, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * width + (hashes % np.uint64(width)).astype(np.int64), np.uint8(1))
    return np.packbits(hits & 1).view(np.int64).reshape(-1, PARITY_LONGS)


def _list_column(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel().view(np.int64)))


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, and for non-empty sets a ``digest`` and the ``bands`` of the signature."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, size)
                found, count = signatures(hashes, bounds), np.diff(bounds)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(count), BANDS))
                for row in range(BAND_ROWS):
                    keys = mix(keys + found[:, row::BAND_ROWS])
                digests = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first), pa.array(count, pa.int64()), pa.array(digests, pa.binary()), _list_column(keys)],
                    names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the whole ``signature`` and the ``parity`` of each text.

    They take far more room than bands, so they are worked out only for texts
    that share a band with another.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, size)
                found = pa.array([row.tobytes() for row in signatures(hashes, bounds)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first), pa.array(np.diff(bounds), pa.int64()), found, _list_column(parities(hashes, bounds))],
                    names=["doc_id", "n_shingles", "signature", "parity"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, signature binary, parity array<long>")


def _in_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of df whose doc_id is in pairs, and few others.

    They are chosen by a bucket of the id, of which there are a fixed number,
    so the list sent to every task is bounded however many pairs there are.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BUCKETS)).cast("int")
    wanted = pairs.select(bucket("a").alias("bucket")).union(pairs.select(bucket("b"))).distinct()
    return df.withColumn("bucket", bucket("doc_id")).join(F.broadcast(wanted), "bucket", "left_semi").drop("bucket")


def _like_signatures(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose signatures agree in at least this share of places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1) for c in ("of_a", "of_b"))
            like = pa.array((one == other).mean(axis=1) >= least) if batch.num_rows else pa.array([], pa.bool_())
            yield batch.select(["a", "b"]).filter(like)

    signed = _in_pairs(texts.select("doc_id", "signature"), pairs)
    both = pairs.join(signed.toDF("a", "of_a"), "a").join(signed.toDF("b", "of_b"), "b")
    return both.mapInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.  Only texts in pairs are read again."""
    chosen = _in_pairs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), pairs)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, size)
                rows = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, stop - first), pa.array(rows, pa.binary())], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                like.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(like, pa.bool_()))

    known = written(chosen.mapInArrow(sets, "doc_id long, shingles binary"), "shingles")
    both = pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b")
    return both.mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LIKE_PERCENT) -> DataFrame:
    """Groups of texts linked by similar shingle sets.

    Two texts are linked if their sets of distinct shingles (words in a row,
    A-Z read as a-z) share at least ``percent`` of their union.  Returns for
    each row of docs ``doc_id`` (a long), ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, its own included) and ``kept`` (whether
    that is its own).  A null or empty text has no shingles and no links;
    repeated rows share their result; an empty table gives no rows.
    """
    texts = written(_fingerprints(docs, shingle_words), "fingerprints")
    classes = texts.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = written(classes, "shingle-classes")
    chosen = texts.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    in_bands = chosen.select("doc_id", F.explode("bands").alias("band"))

    bands = in_bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = written(in_bands.join(bands, "band"), "bands")
    least = percent / 100 - SIGNATURE_SLACK
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(_signed(_in_pairs(own, buckets.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))), shingle_words), "signatures")

    def links(pairs: DataFrame) -> DataFrame:
        like = written(_like_signatures(written(pairs.distinct(), "text-pairs"), signed, least), "like-signatures")
        return _confirmed(like, docs, shingle_words, percent)

    first_links = written(links(buckets.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))), "text-links")
    groups = written(components(first_links), "text-groups")

    grouped = buckets.where("n > 2").join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    apart = written(grouped.where("doc_id <> first").join(mixed, "band").select("band", "doc_id", "component"), "texts-apart")
    parity = _in_pairs(signed.select("doc_id", "n_shingles", "parity"), apart.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")))
    apart = written(apart.join(parity, "doc_id"), "texts-apart")
    one, other = (apart.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "component", "parity"))) for side in "ab")
    unlike = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_LONGS))
    few = unlike * (100 + percent) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    across = one.join(other, "band").where((F.col("component_a") < F.col("component_b")) & few).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    more_links = links(across)
    groups = components(first_links.union(more_links))

    of_class = classes.join(groups.toDF("class_id", "component_id"), "class_id", "left")
    found = texts.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.coalesce("component_id", "class_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), shingle_words=2)
