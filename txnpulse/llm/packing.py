"""Best-fit-decreasing packing of texts into token sequences of one capacity.

Placing the longest piece first into the tightest sequence that still holds it
needs only the number of pieces of each length, of which there are at most as
many as the capacity.  So the whole corpus is packed as one, without bringing
its pieces together: the cluster counts lengths, the plan places runs of equal
pieces, and each piece then finds its place from its rank among its equals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.shared_tables import written
from txnpulse.llm.token_ids import encoder, vocabulary_path
from txnpulse.llm.words import text_slices

SEQUENCE_TOKENS = 4096


class CapacityTree:
    """Segment tree over remaining capacities, holding open sequences by what they still take."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open sequences first, first + 1, ... with the same room."""
        if count and room:
            self.groups.setdefault(room, []).append((first, count))
            if not self.open[room + self.leaves]:
                self._mark(room, True)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove a group of sequences with the smallest room of at least this much."""
        node = least + self.leaves
        if not self.open[node]:
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.groups[room].pop()
        if not self.groups[room]:
            self._mark(room, False)
        return room, first, count


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place all pieces, given how many there are of each length.

    Returns rows (length, rank, sequence, pieces a sequence, offset): from this
    rank on, pieces of the length go to this sequence and those after it, so
    many to each, from this offset.  The result equals placing piece by piece
    the longest first, each into the tightest open sequence: a sequence that
    has just taken a piece is the tightest for the next equal one.
    """
    tree, rows, opened = CapacityTree(capacity), [], 0
    for length in sorted((n for n in counts if n), reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = tree.take(length)
            room, first, count = found or (capacity, opened, -(-left // (capacity // length)))
            opened += 0 if found else count
            each = room // length
            rows.append((length, rank, first, each, capacity - room))
            full = min(count, left // each)
            tree.add(room - each * length, first, full)
            placed = full * each
            if full < count:
                rest = left - placed
                tree.add(room - rest * length, first + full, 1)
                tree.add(room, first + full + 1, count - full - 1)
                placed += rest
            rank, left = rank + placed, left - placed
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                     id_type: str | None = None) -> DataFrame:
    """Cut every text's ids, with an end id after them, into pieces of at most the capacity.

    Keeps the columns of docs but for ``text`` and adds ``piece``, ``start``,
    ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    then ``task`` and ``rank_in_task`` (among pieces of the same length), and
    given an ``id_type`` such as ``<u2`` the ids themselves as ``piece_ids``.  A null text counts
    as empty.  Write the result before using it twice: ranks follow the order
    in which a task meets its rows.
    """
    kept = [f for f in docs.schema.fields if f.name != "text"]
    added = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()),
             ("task", T.IntegerType()), ("rank_in_task", T.LongType())] + [("piece_ids", T.BinaryType())] * bool(id_type)
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in added)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, met = encoder(vocabulary).encode_all, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rest = batch.drop_columns(["text"])
            texts = batch.column("text")
            for first, stop, _, _ in text_slices(texts):
                rows: list[tuple] = []
                for row, ids in enumerate(encode(texts[first:stop].fill_null("").to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((row, piece, start, len(part), zlib.crc32(part), task, met[len(part)],
                                     part.astype(id_type).tobytes() if id_type else None))
                        met[len(part)] += 1
                at, *columns = zip(*rows)
                own = rest.slice(first, stop - first).take(pa.array(at, pa.int64()))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, kind) for c, kind in zip(columns[:len(added)], kinds)]
                yield pa.RecordBatch.from_arrays([*own.columns, *arrays], names=schema.names)

    return docs.select(*(f.name for f in kept), "text").mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length``, ``task`` and ``rank_in_task``.

    Only the number of pieces of each length reaches the driver, at most as
    many rows as the capacity.
    """
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = by_task.select("task", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("rank_before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("rank_before") + F.col("rank_in_task"))
    ranked = ranked.drop("task", "rank_in_task", "rank_before")
    schema = T.StructType([*(f for f in ranked.schema.fields if f.name != "rank"), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            _, first_rank, sequence, each, offset = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            nth = rank - first_rank
            own = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], names=schema.names)

    return ranked.mapInArrow(place, schema)


def pack_texts(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all texts into as few sequences as best-fit decreasing finds.

    One row for each piece of a text, with the columns of ``docs`` but for
    ``text``.  Texts longer than the capacity are cut into full pieces and a
    rest.  Null and empty texts hold the end id alone; repeated rows are packed
    each on their own; an empty table gives no rows.  Columns of docs named
    like an added one are dropped.
    """
    added = {"piece", "start", "length", "ids_crc32", "task", "rank_in_task", "rank", "rank_before", "n", "sequence_id", "offset", "piece_ids"}
    own = docs.select(*(c for c in docs.columns if c not in added))
    return place_pieces(written(tokenized_pieces(own, vocabulary, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_texts(docs, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=1)
