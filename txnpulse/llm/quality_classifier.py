"""Text quality from a byte-level convolutional network.

A text is read as overlapping chunks of bytes that cover it from end to end.
Learned filters slide over each chunk; the strongest response of each filter
gives the chunk's score, and the mean of the chunks' scores gives the text's
probability.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.labelled_sample import held_out, labelled_sample
from txnpulse.llm.words import text_slices

CHUNK, STEP = 256, 192
"""Bytes in a chunk, and from one chunk's start to the next."""

BLOCK = 4
"""Filters are two blocks wide and move on by one block."""

SAMPLE_TEXTS = 4000
SAMPLE_CHUNKS = 8
"""A model is fitted on at most so many labelled texts, and so many chunks of each."""

KEPT_FROM = 0.7


def chunk_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of these sizes: the text of each chunk and the chunk's first byte in it."""
    count = np.maximum(1, -(-(sizes - CHUNK) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP


def read_chunks(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The bytes of chunks, one row each, with zeros beyond the end of a text."""
    at = (offsets[text] + start)[:, None] + np.arange(CHUNK)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, data[np.minimum(at, max(0, len(data) - 1))], 0) if len(data) else np.zeros(at.shape, np.uint8)


class ByteNetwork:
    """Byte vectors, filters two blocks wide, the strongest response of each, and one weight for each filter."""

    def __init__(self, filters: int = 32, width: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        self.weights = {
            "bytes": normal(256, width) * 0.5, "filters": normal(BLOCK * width, 2 * filters) / np.float32(np.sqrt(2 * BLOCK * width)),
            "shift": np.zeros(filters, np.float32), "out": normal(filters) * 0.1, "bias": np.zeros(1, np.float32),
        }

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        blocks = w["bytes"][chunks].reshape(len(chunks), CHUNK // BLOCK, -1)
        both = blocks @ w["filters"]
        half = both.shape[2] // 2
        return blocks, both[:, :-1, :half] + both[:, 1:, half:]

    def chunk_scores(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds of each chunk."""
        strongest = np.maximum(self._responses(chunks)[1].max(axis=1) + self.weights["shift"], 0)
        return strongest @ self.weights["out"] + self.weights["bias"]

    def gradients(self, chunks: np.ndarray, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss over texts, given each chunk's text."""
        w = self.weights
        blocks, responses = self._responses(chunks)
        where = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0] + w["shift"]
        active = np.maximum(strongest, 0)
        count = np.bincount(text, minlength=len(label))
        logit = np.bincount(text, active @ w["out"] + w["bias"], len(label)) / count
        wrong = ((1 / (1 + np.exp(-logit)) - label) / len(label) / count)[text].astype(np.float32)
        back = wrong[:, None] * w["out"] * (strongest > 0)
        grads = {"out": wrong @ active, "bias": wrong.sum(keepdims=True), "shift": back.sum(axis=0)}
        half, row = back.shape[1], np.arange(len(chunks))[:, None]
        first, second = blocks[row, where], blocks[row, where + 1]
        grads["filters"] = np.concatenate([np.einsum("nf,nfk->kf", back, first), np.einsum("nf,nfk->kf", back, second)], axis=1)
        grads["bytes"] = np.zeros_like(w["bytes"])
        pieces = chunks.reshape(len(chunks), -1, BLOCK)
        for side, part in ((0, w["filters"][:, :half]), (1, w["filters"][:, half:])):
            to_bytes = back[:, :, None] * part.T
            np.add.at(grads["bytes"], pieces[row, where + side], to_bytes.reshape(*to_bytes.shape[:2], BLOCK, -1))
        return grads

    def fit(self, chunks: np.ndarray, text: np.ndarray, label: np.ndarray, steps: int = 600, batch: int = 48, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
        """Fit by Adam.  Chunks are sorted by text; a sample of one class gives a constant score."""
        if len(np.unique(label)) < 2:
            self.weights["out"][:] = 0
            self.weights["bias"][:] = 0 if not len(label) else 4 * label[0] - 2
            return self
        rng, first = np.random.default_rng(seed), np.searchsorted(text, np.arange(len(label) + 1))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.choice(len(label), min(batch, len(label)), replace=False)
            rows = np.concatenate([np.arange(first[t], first[t + 1]) for t in chosen])
            own = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
            for name, g in self.gradients(chunks[rows], own, label[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                now = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[name] -= (now * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)
        return self

    def scores(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 512) -> np.ndarray:
        """Probability of each text, from all of its bytes."""
        text, start = chunk_starts(np.diff(offsets))
        logits = [self.chunk_scores(read_chunks(data, offsets, text[i:i + at_once], start[i:i + at_once])) for i in range(0, len(text), at_once)]
        logit = np.bincount(text, np.concatenate(logits)) / np.bincount(text)
        return 1 / (1 + np.exp(-logit))


def fit_network(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chunks: int = SAMPLE_CHUNKS) -> ByteNetwork:
    """Fit a network on labelled texts (``labels``: ``doc_id`` and ``label``, 1 for good).

    At most ``sample_texts`` texts are used, and of each at most
    ``sample_chunks`` evenly spaced chunks, so the driver receives a bounded
    number of bytes however long the texts are.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                text, start = chunk_starts(np.diff(offsets))
                bounds = np.searchsorted(text, np.arange(stop - first + 1))
                drawn = [np.unique(np.linspace(a, b - 1, min(b - a, sample_chunks)).astype(int)) for a, b in zip(bounds[:-1], bounds[1:])]
                chunks = [read_chunks(data, offsets, text[d], start[d]).tobytes() for d in drawn]
                own = batch.slice(first, stop - first)
                yield pa.RecordBatch.from_arrays([own.column("doc_id").cast(pa.string()), own.column("label").cast(pa.int32()), pa.array(chunks, pa.binary())], names=["doc_id", "label", "chunks"])

    sample = labelled_sample(docs, labels, sample_texts).mapInArrow(draw, "doc_id string, label int, chunks binary")
    rows = sorted(sample.collect())
    chunks = np.frombuffer(b"".join(row["chunks"] for row in rows), dtype=np.uint8).reshape(-1, CHUNK)
    text = np.repeat(np.arange(len(rows)), [len(row["chunks"]) // CHUNK for row in rows])
    return ByteNetwork().fit(chunks, text, np.array([row["label"] for row in rows], dtype=np.int64))


def score_texts(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good.

    Every byte of a text counts.  Null and empty texts get the score of an
    empty chunk; repeated rows get equal scores; a column of docs named
    ``score`` is replaced.
    """
    own = docs.drop("score")
    kept = own.columns
    schema = T.StructType([*own.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [network.scores(data, offsets) for _, _, data, offsets in text_slices(batch.column("text"))]
            scores = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=schema.names)

    return own.mapInArrow(score, schema)


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that models may learn from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a network that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fit_network(docs, quality_labels(spark, folder)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
