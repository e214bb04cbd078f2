"""Packed training sequences as rows of fixed-width id matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.llm.packing import SEQUENCE_TOKENS, place_pieces, tokenized_pieces
from txnpulse.llm.shared_tables import written
from txnpulse.llm.token_ids import vocabulary_path

MATRIX_ROW = "sequence_id long, n_tokens int, ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, pieces array<int>"


def packed_matrices(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_type: str = "<u2") -> DataFrame:
    """Tokenize the texts of ``docs`` (``doc_id``, ``text``) and pack them into matrix rows.

    Each row holds one sequence: ``ids``, padded with zeros to the capacity;
    ``positions`` of the same width, which start again from 0 with each
    segment; ``segment_ends``, the cumulative segment lengths from 0 on; and
    the document and piece of each segment.  Ids and positions are binary, of
    ``id_type``; concatenated rows form the id matrix.  A text longer than the
    capacity is cut without loss: its pieces in order give back all its ids.
    Null and empty texts hold the end id alone; repeated rows are packed each on
    their own; a null doc_id stays null; an empty table gives no rows.
    """
    if max(end_id, capacity) > np.iinfo(id_type).max:
        raise ValueError(f"{id_type} can't hold id {end_id} or position {capacity}")
    pieces = written(tokenized_pieces(docs.select("doc_id", "text"), vocabulary, end_id, capacity, id_type), "token-pieces")
    placed = place_pieces(pieces.drop("start", "ids_crc32"), capacity)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            sequence = batch.column("sequence_id").to_numpy()
            if not len(sequence):
                continue
            last = int(np.searchsorted(sequence, sequence[-1]))  # the last sequence may go on in the next batch
            if last or waiting and waiting[-1]["sequence_id"][-1].as_py() != sequence[0]:
                yield matrix_rows(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield matrix_rows(pa.Table.from_batches(waiting))

    def matrix_rows(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        sequence, offset, length = (table[name].to_numpy() for name in ("sequence_id", "offset", "length"))
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        sizes = np.add.reduceat(length, first)
        row = np.repeat(np.arange(len(first)), sizes)
        ids, positions = np.zeros((2, len(first), capacity), dtype=id_type)
        column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids[row, column] = np.frombuffer(b"".join(table["piece_ids"].to_pylist()), dtype=id_type)
        positions[row, column] = column - np.repeat(offset, length)
        bounds = np.append(first, len(sequence)).astype(np.int32)
        ends = np.insert(offset + length, first, 0).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(ends))]
        lists += [pa.ListArray.from_arrays(pa.array(bounds), table[name].combine_chunks()) for name in ("doc_id", "piece")]
        binary = [pa.array([r.tobytes() for r in values], pa.binary()) for values in (ids, positions)]
        names = ["sequence_id", "n_tokens", "ids", "positions", "segment_ends", "doc_ids", "pieces"]
        return pa.RecordBatch.from_arrays([pa.array(sequence[first]), pa.array(sizes.astype(np.int32)), *binary, *lists], names=names)

    ordered = placed.withColumn("doc_id", F.col("doc_id").cast("long")).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return ordered.mapInArrow(rows, MATRIX_ROW)


def document_matrices(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed rows of an id matrix, by the byte-level vocabulary of 50,256 ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed_matrices(docs, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir), end_id=50_256)
