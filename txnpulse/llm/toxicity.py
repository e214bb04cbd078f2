"""Toxicity of texts from a bidirectional recurrent network with attention.

A text is read as overlapping windows of words that cover it from end to end.
Each word enters as a vector of its own and a vector made of its characters.
Gated recurrent units read a window in both directions, attention weighs their
states, and the most toxic window decides for the text.  Training and scoring
are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.labelled_sample import labelled_sample
from txnpulse.llm.words import ALPHANUMERIC, hash_words, mix, text_slices, word_spans

WINDOW, STEP = 32, 24
"""Words in a window, and from one window's start to the next."""

WORD_BITS, PIECE_BITS = 15, 15
"""Words share 2**15 vectors by hash, and so do pieces of four bytes within words."""

SAMPLE_TEXTS = 4000
SAMPLE_WINDOWS = 12
"""A model is fitted on at most so many labelled texts, and so many windows of each."""

TOXIC_FROM = 0.5

_NO_WORD = 0


class Words:
    """The distinct words of some texts: a number for each, its pieces of up to four bytes, and where it occurs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends = word_spans(data, offsets, ALPHANUMERIC)
        hashes, first, self.at = np.unique(hash_words(data, starts, ends, ALPHANUMERIC), return_index=True, return_inverse=True)
        self.bounds = np.searchsorted(starts, offsets)
        self.word = np.concatenate([[_NO_WORD], (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)])
        self.at = self.at.ravel() + 1
        sizes = ends[first] - starts[first]
        self.piece_of = np.repeat(np.arange(1, len(first) + 1), sizes)
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(starts[first] - begin, sizes) + np.arange(int(sizes.sum()))
        letters = np.where((data >= 65) & (data <= 90), data + 32, data)[at].astype(np.int64) if len(at) else at
        inner = np.arange(len(letters)) - np.repeat(begin, sizes)
        pieces = letters.astype(np.uint64)
        for back in range(1, 4):
            pieces[back:] |= np.where(inner[back:] >= back, letters[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
        self.piece = (mix(pieces) >> np.uint64(64 - PIECE_BITS)).astype(np.int64)


def window_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each window, and its words as rows of numbers into ``words``; 0 stands for no word."""
    sizes = np.diff(words.bounds)
    count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP + words.bounds[text]
    at = start[:, None] + np.arange(WINDOW)
    inside = at < words.bounds[text + 1][:, None]
    return text, np.where(inside, np.append(words.at, 0)[np.minimum(at, len(words.at))], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _summed(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows in which row i sums the rows that ``at`` gives to i."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(at):
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(at[order]) > 0]))
        out[at[order[first]]] = np.add.reduceat(rows[order], first)
    return out


class GatedNetwork:
    """Word and character vectors, gated units in both directions, attention, and one output."""

    def __init__(self, width: int = 8, units: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.units = units
        # Vectors start at zero, so that words and pieces never seen in training say nothing.
        self.weights = {"words": np.zeros((1 << WORD_BITS, width), np.float32), "pieces": np.zeros((1 << PIECE_BITS, width), np.float32),
                        "attention": np.zeros(2 * units, np.float32), "out": normal(2 * units), "bias": np.full(1, -1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": normal(2 * width, 3 * units), f"{way}_own": normal(units, 3 * units), f"{way}_bias": np.zeros(3 * units, np.float32)}

    def word_vectors(self, word: np.ndarray, piece: np.ndarray, piece_of: np.ndarray) -> np.ndarray:
        """One row for each distinct word: its own vector and the mean vector of its pieces."""
        sums = np.zeros((len(word), self.weights["pieces"].shape[1]), np.float32)
        if len(piece):
            begin = np.flatnonzero(np.concatenate([[True], piece_of[1:] != piece_of[:-1]]))
            sizes = np.diff(np.append(begin, len(piece)))
            sums[piece_of[begin]] = np.add.reduceat(self.weights["pieces"][piece], begin) / sizes[:, None]
        return np.concatenate([self.weights["words"][word], sums], axis=1)

    def _read(self, way: str, given: np.ndarray, filled: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States of all steps in reading order; steps without a word leave the state as it is."""
        n, own = self.units, self.weights[f"{way}_own"]
        state = np.zeros((given.shape[1], n), np.float32)
        states, steps = np.empty((len(given), *state.shape), np.float32), []
        for i, (x, on) in enumerate(zip(given, filled)):
            inner = state @ own
            gates = _sigmoid(x[:, :2 * n] + inner[:, :2 * n])
            update, reset = gates[:, :n] * on[:, None], gates[:, n:]
            fresh = np.tanh(x[:, 2 * n:] + reset * inner[:, 2 * n:])
            if keep:
                steps.append((state, gates[:, :n], reset, fresh, inner[:, 2 * n:]))
            states[i] = state = state + update * (fresh - state)
        return states, steps

    def _forward(self, vectors: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple:
        w, filled = self.weights, (windows.T > 0).astype(np.float32)
        given = {way: (vectors @ w[f"{way}_in"] + w[f"{way}_bias"])[windows.T] for way in ("ahead", "back")}
        ahead, steps_ahead = self._read("ahead", given["ahead"], filled, keep)
        back, steps_back = self._read("back", given["back"][::-1], filled[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weight = np.exp(np.clip(states @ w["attention"], -30, 30)) * filled
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        return pooled @ w["out"] + w["bias"], filled, states, weight, pooled, steps_ahead, steps_back

    def window_scores(self, vectors: np.ndarray, windows: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Log-odds of each window."""
        return np.concatenate([np.zeros(0, np.float32), *(self._forward(vectors, windows[i:i + at_once])[0] for i in range(0, len(windows), at_once))])

    def _read_back(self, way: str, steps: list, filled: np.ndarray, wrong: np.ndarray, grads: dict[str, np.ndarray]) -> np.ndarray:
        """Gradients of what a direction was given, from those of its states, in reading order."""
        n, own = self.units, self.weights[f"{way}_own"]
        given = np.empty((len(steps), wrong.shape[1], 3 * n), np.float32)
        carried, grads[f"{way}_own"] = np.zeros(wrong.shape[1:], np.float32), np.zeros_like(own)
        for i in range(len(steps) - 1, -1, -1):
            state, update, reset, fresh, inner = steps[i]
            now, on = carried + wrong[i], filled[i][:, None]
            to_fresh = now * update * on * (1 - fresh * fresh)
            to_update = now * on * (fresh - state) * update * (1 - update)
            to_reset = to_fresh * inner * reset * (1 - reset)
            given[i] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
            to_inner = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            grads[f"{way}_own"] += state.T @ to_inner
            carried = now * (1 - update * on) + to_inner @ own.T
        return given

    def gradients(self, words: tuple[np.ndarray, ...], windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss over windows, one of each text."""
        w, vectors = self.weights, self.word_vectors(*words)
        logit, filled, states, weight, pooled, steps_ahead, steps_back = self._forward(vectors, windows, keep=True)
        wrong = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        grads = {"out": wrong @ pooled, "bias": wrong.sum(keepdims=True)}
        to_pooled = wrong[:, None] * w["out"]
        attended = np.einsum("tnk,nk->tn", states, to_pooled)
        to_weight = weight * (attended - (weight * attended).sum(axis=0))
        grads["attention"] = np.einsum("tn,tnk->k", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attention"]
        to_vectors = np.zeros_like(vectors)
        for way, steps, own, on, at in (("ahead", steps_ahead, to_states[:, :, :self.units], filled, windows.T),
                                        ("back", steps_back, to_states[::-1, :, self.units:], filled[::-1], windows.T[::-1])):
            given = self._read_back(way, steps, on, own, grads).reshape(-1, 3 * self.units)
            read = vectors[at.ravel()]
            grads[f"{way}_in"], grads[f"{way}_bias"] = read.T @ given, given.sum(axis=0)
            to_vectors += _summed(at.ravel(), given, len(vectors)) @ w[f"{way}_in"].T
        word, piece, piece_of = words
        width = w["words"].shape[1]
        grads["words"] = _summed(word[1:], to_vectors[1:, :width], len(w["words"]))
        to_pieces = to_vectors[:, width:] / np.maximum(np.bincount(piece_of, minlength=len(word)), 1)[:, None]
        grads["pieces"] = _summed(piece, to_pieces[piece_of], len(w["pieces"]))
        return grads

    def fit(self, texts: list[tuple[np.ndarray, ...]], label: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.01, seed: int = 3) -> GatedNetwork:
        """Fit by Adam.  Each text is (word, piece, piece_of, windows); a sample of one class gives a constant score.

        Each step judges a text by one window, drawn with odds that grow with
        its score: any at first, and only the most toxic one towards the end.
        """
        if len(np.unique(label)) < 2:
            self.weights["out"][:] = 0
            self.weights["bias"][:] = 0 if not len(label) else 4 * label[0] - 2
            return self
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.choice(len(label), min(batch, len(label)), replace=False)
            own = [texts[t] for t in chosen]
            shift = np.cumsum([0, *(len(t[0]) - 1 for t in own)])
            words = (np.concatenate([[_NO_WORD], *(t[0][1:] for t in own)]), np.concatenate([t[1] for t in own]), np.concatenate([t[2] + s for t, s in zip(own, shift)]))
            windows = np.concatenate([np.where(t[3] > 0, t[3] + s, 0) for t, s in zip(own, shift)])
            text = np.repeat(np.arange(len(own)), [len(t[3]) for t in own])
            left = min(1, 2 * (1 - step / (steps + 1)))
            order = np.lexsort((self.window_scores(self.word_vectors(*words), windows) + left * rng.gumbel(size=len(text)), text))
            drawn = order[np.flatnonzero(np.append(text[1:] != text[:-1], True))]
            for name, g in self.gradients(words, windows[drawn], label[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                self.weights[name] -= (rate * left * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-6)).astype(np.float32)
        return self

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text, from all of its windows."""
        words = Words(data, offsets)
        text, windows = window_words(words)
        logit = self.window_scores(self.word_vectors(words.word, words.piece, words.piece_of), windows)
        return _sigmoid(np.maximum.reduceat(logit.astype(np.float64), np.searchsorted(text, np.arange(len(offsets) - 1))))


def _sampled_text(data: np.ndarray, offsets: np.ndarray, sample_windows: int) -> tuple[np.ndarray, ...]:
    """A single text's (word, piece, piece_of, windows), with evenly spaced windows and only their words."""
    words = Words(data, offsets)
    windows = window_words(words)[1]
    windows = windows[np.unique(np.linspace(0, len(windows) - 1, min(len(windows), sample_windows)).astype(int))]
    used, windows = np.unique(np.append(windows, 0), return_inverse=True)
    windows = windows.ravel()[:-1].reshape(-1, WINDOW)
    kept = np.isin(words.piece_of, used)
    return words.word[used], words.piece[kept], np.searchsorted(used, words.piece_of[kept]), windows


def fit_network(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_windows: int = SAMPLE_WINDOWS) -> GatedNetwork:
    """Fit a network on labelled texts (``labels``: ``doc_id`` and ``label``, 1 for toxic).

    At most ``sample_texts`` texts are used, and of each at most
    ``sample_windows`` evenly spaced windows, so the driver receives a bounded
    number of words however long the texts are.
    """
    fields = ("word", "piece", "piece_of", "windows")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_slices(batch.column("text")):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    found.append([part.astype(np.int32).tobytes() for part in _sampled_text(data[a:b], np.array([0, b - a]), sample_windows)])
            parts = [pa.array([row[i] for row in found], pa.binary()) for i in range(len(fields))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()), *parts], names=["doc_id", "label", *fields])

    sample = labelled_sample(docs, labels, sample_texts).mapInArrow(draw, "doc_id string, label int, " + ", ".join(f"{name} binary" for name in fields))
    rows = sorted(sample.collect())
    texts = [tuple(np.frombuffer(row[name], np.int32).astype(np.int64) for name in fields) for row in rows]
    return GatedNetwork().fit([(*t[:3], t[3].reshape(-1, WINDOW)) for t in texts], np.array([row["label"] for row in rows], dtype=np.int64))


def score_toxicity(docs: DataFrame, network: GatedNetwork) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that a text is toxic.

    Every window of a text counts.  Null and empty texts, and those without
    words, get the score of an empty window; repeated rows get equal scores; a
    column of docs named ``toxicity`` is replaced.
    """
    own = docs.drop("toxicity")
    kept = own.columns
    schema = T.StructType([*own.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [network.scores(data, offsets) for _, _, data, offsets in text_slices(batch.column("text"))]
            scores = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=schema.names)

    return own.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a network that has not seen the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_network(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
