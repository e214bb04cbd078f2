"""Benchmark passages found in training texts by a positional inverted index.

Each task indexes its own texts: for every term of the benchmark, the positions
at which it stands.  A passage is found from its rarest term: the positions of
that term, less its place in the passage, are where the passage could start,
and the lists of the other terms, adjusted likewise, are intersected with them
from the rarest to the most frequent.  The index is sharded by text, so texts
and postings never cross the network; the benchmark goes to every task in
blocks of bounded size, one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.shared_tables import written
from txnpulse.llm.words import ALPHANUMERIC, text_slices, words_by_text

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
"""Benchmark text that one pass sends to every task."""


@dataclass
class Passages:
    """Word windows of benchmark items: term numbers, one row each, -1 beyond a shorter item's end."""

    terms: np.ndarray  # sorted hashes of all words of the windows
    windows: np.ndarray  # distinct windows
    members: np.ndarray  # (window, item), sorted by window
    items: list[str]


def passages(items: list[tuple[str, str]], window: int) -> Passages:
    """Windows of consecutive words of each (id, text); an item with fewer words is one window."""
    texts = pa.array([text for _, text in items], pa.string())
    hashes, owner = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int64)]
    filled = [np.zeros((0, window), bool)]
    for first, stop, data, offsets in text_slices(texts):
        words, bounds = words_by_text(data, offsets, ALPHANUMERIC)
        for item in range(first, stop):
            own = words[bounds[item - first]:bounds[item - first + 1]]
            if len(own):
                padded = np.pad(own, (0, max(0, window - len(own))))
                hashes.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                filled.append(np.broadcast_to(np.arange(window) < len(own), hashes[-1].shape))
                owner.append(np.full(len(hashes[-1]), item))
    hashes, filled, owner = np.concatenate(hashes), np.concatenate(filled), np.concatenate(owner)
    terms = np.unique(hashes[filled])
    numbered = np.where(filled, np.searchsorted(terms, hashes), -1)
    windows, which = np.unique(numbered, axis=0, return_inverse=True)
    members = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
    return Passages(terms, windows, members, [item for item, _ in items])


class PositionalIndex:
    """Postings of the benchmark's terms over the words of some texts."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, terms: np.ndarray):
        at = np.searchsorted(terms, words)
        at[at == len(terms)] = 0
        self.term_at = np.where(terms[at] == words, at, -2) if len(terms) else np.full(len(words), -2)
        known = np.flatnonzero(self.term_at >= 0)
        order = np.argsort(self.term_at[known], kind="stable")
        self.positions = known[order]
        self.first = np.searchsorted(self.term_at[self.positions], np.arange(len(terms) + 1))
        self.text_first, self.text_end = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
        self.keys = self.term_at[self.positions] * (len(words) + 1) + self.positions

    def _from_rarest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each posting of each window's rarest term: the window, the position, and the window's places by rarity."""
        used = windows >= 0
        frequency = np.where(used, np.diff(self.first)[windows], np.iinfo(np.int64).max)
        found = np.flatnonzero(frequency.min(axis=1) > 0)
        order = np.argsort(frequency[found], axis=1, kind="stable")
        rarest = windows[found, order[:, 0]]
        count = self.first[rarest + 1] - self.first[rarest]
        row = np.repeat(np.arange(len(found)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        by_rarity = np.zeros(windows.shape, dtype=order.dtype)
        by_rarity[found] = order
        return found[row], self.positions[self.first[rarest][row] + nth], by_rarity

    def phrases(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of every exact occurrence inside one text."""
        row, at, by_rarity = self._from_rarest(windows)
        start = at - by_rarity[row, 0]
        inside = (start >= self.text_first[at]) & (start + (windows >= 0).sum(axis=1)[row] <= self.text_end[at])
        row, start = row[inside], start[inside]
        for rank in range(1, windows.shape[1]):
            place = by_rarity[row, rank]
            term = windows[row, place]
            same = (term < 0) | (self.term_at[np.minimum(start + place, len(self.term_at) - 1)] == term)
            row, start = row[same], start[same]
        return row, start

    def nearby(self, windows: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, position of its rarest term) where every other term stands at most ``reach`` words away."""
        row, at, by_rarity = self._from_rarest(windows)
        size = len(self.term_at) + 1
        for rank in range(1, windows.shape[1]):
            term = windows[row, by_rarity[row, rank]]
            low = np.searchsorted(self.keys, term * size + np.maximum(at - reach, self.text_first[at]))
            high = np.searchsorted(self.keys, term * size + np.minimum(at + reach + 1, self.text_end[at]))
            near = (term < 0) | (low < high)
            row, at = row[near], at[near]
        return row, at


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").toLocalIterator():
        if block and size + len(row[1]) > max_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, reach: int = 2 * WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of ``docs`` that lie inside passages of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and characters outside ASCII, A-Z read as
    a-z.  A passage is any ``window`` consecutive words of an item, or the
    whole of a shorter item.  Adds to docs: ``n_words``; ``spans``, the
    disjoint word ranges covered by exact passages (end exclusive);
    ``item_ids``, the items they come from; and ``near_item_ids``, the items of
    which all words of a passage stand within ``reach`` words of its rarest
    one, in any order.  Null and empty texts have no words; empty items match
    nothing, and an item without an id is called ''; repeated rows are each
    marked; columns of docs named like an added one are dropped.
    """
    found = docs.drop("n_words", "spans", "item_ids", "near_item_ids")
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        found = _mark(written(found, "passages") if number else found, passages(block, window), reach)
    return found


def _mark(docs: DataFrame, known: Passages, reach: int) -> DataFrame:
    """One pass over the texts, adding to what an earlier pass has marked."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    added = {"n_words": pa.int64(), "spans": span, "item_ids": pa.list_(pa.string()), "near_item_ids": pa.list_(pa.string())}
    own = docs.drop(*added)
    schema = T.StructType([*own.schema.fields, *T.StructType.fromDDL("n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, near_item_ids array<string>")])
    kept, length = own.columns, (known.windows >= 0).sum(axis=1)
    first_member = np.searchsorted(known.members[:, 0], np.arange(len(known.windows) + 1))

    def items_of(window: int) -> list[str]:
        return [known.items[i] for i in known.members[first_member[window]:first_member[window + 1], 1]]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(first, stop - first)
                spans, items, near = (part.column(name).to_pylist() if name in batch.schema.names else [[] for _ in range(first, stop)] for name in ("spans", "item_ids", "near_item_ids"))
                words, bounds = words_by_text(data, offsets, ALPHANUMERIC)
                if len(words) and len(known.windows):
                    index = PositionalIndex(words, bounds, known.terms)
                    windows, starts = index.phrases(known.windows)
                    texts = np.searchsorted(bounds, starts, side="right") - 1
                    for text, begin, size, window in zip(texts.tolist(), (starts - bounds[texts]).tolist(), length[windows].tolist(), windows.tolist()):
                        spans[text].append({"start": begin, "end": begin + size})
                        items[text] += items_of(window)
                    windows, at = index.nearby(known.windows, reach)
                    for text, window in set(zip((np.searchsorted(bounds, at, side="right") - 1).tolist(), windows.tolist())):
                        near[text] += items_of(window)
                values = [np.diff(bounds), [joined(s) for s in spans], [sorted(set(i)) for i in items], [sorted(set(i)) for i in near]]
                columns = [part.column(name) for name in kept]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(v, kind) for v, kind in zip(values, added.values()))], names=schema.names)

    return docs.mapInArrow(mark, schema)


def joined(spans: list[dict]) -> list[dict]:
    """Disjoint spans that cover the same words, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def contaminated_documents(spark: SparkSession, folder: str, window: int = WINDOW_WORDS) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "near_item_ids")
