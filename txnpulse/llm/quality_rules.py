"""Content and boilerplate lines, labelled by a linear-chain conditional random field.

Every line with a word is described by a few counts.  A conditional random
field scores lines and transitions between them, Viterbi decoding finds the
best labelling of the whole text, and the share of its words that stand in
content lines decides whether the text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.labelled_sample import labelled_sample
from txnpulse.llm.page_text import region_lines
from txnpulse.llm.quality_classifier import quality_labels
from txnpulse.llm.words import WordKind, hash_words, mix, text_slices, word_spans

WORDS = WordKind([(0x20, 0x20), (0x09, 0x0D)], fold_case=False)
LINES = WordKind([(0x0A, 0x0A)], fold_case=False)

SAMPLE_TEXTS = 3000
SAMPLE_LINES = 40
"""The field is fitted on at most so many labelled texts, and so many lines of each."""

RUN_LINES = 10
"""Of longer texts, runs of so many lines are drawn."""

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_CONTENT_SHARE = 0.5

_ODD, _UPPER, _DIGIT, _POINT, _STOP = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", range(65, 91), range(48, 58), b".!?,;:", b".!?"))
_CHAR = (np.arange(256) < 0x80) | (np.arange(256) >= 0xC0)

FEATURES = 12


@dataclass
class Described:
    """Counts of some texts, and a description of each of their lines that holds a word."""

    counts: np.ndarray  # (text, 5): words, characters in words, symbols, repeated lines, words in repeated windows
    line_text: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _sums(flags: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[end] - total[first]


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Which values equal an earlier one."""
    _, first = np.unique(keys, return_index=True)
    seen = np.ones(len(keys), dtype=bool)
    seen[first] = False
    return seen


def _in_repeated_windows(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a window of three that their text holds more than once."""
    hit = np.zeros(len(words), dtype=bool)
    if len(words) < 3:
        return hit
    whole = np.flatnonzero(text[2:] == text[:-2])
    keys = mix(mix(mix(words[whole]) + words[whole + 1]) + words[whole + 2]) + mix(text[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
    for shift in range(3):
        hit[twice + shift] = True
    return hit


def describe(data: np.ndarray, offsets: np.ndarray) -> Described:
    """Describe texts given as bytes and offsets."""
    size = len(offsets) - 1
    starts, ends = word_spans(data, offsets, WORDS)
    words = hash_words(data, starts, ends, WORDS)
    text = np.searchsorted(offsets, starts, side="right") - 1
    line_first, line_end = word_spans(data, offsets, LINES)
    first_word = np.searchsorted(starts, line_first)
    line_words = np.searchsorted(starts, line_end) - first_word
    full = line_words > 0
    line_first, line_end, first_word, line_words = (a[full] for a in (line_first, line_end, first_word, line_words))
    line_text = np.searchsorted(offsets, line_first, side="right") - 1
    again = _seen_before(hash_words(data, line_first, line_end, LINES) + mix(line_text.astype(np.uint64)))
    repeated = _in_repeated_windows(words, text)
    total = lambda flags, of: np.bincount(of, flags, size).astype(np.int64)
    in_words = _sums(_CHAR[data], starts, ends)
    counts = np.stack([total(np.ones(len(words)), text), total(in_words, text), _sums(_ODD[data], offsets[:-1], offsets[1:]), total(again, line_text), total(repeated, text)], axis=1)

    end_word = first_word + line_words
    chars = np.maximum(1, _sums(_CHAR[data], line_first, line_end))
    share = lambda flags: _sums(flags[data], line_first, line_end) / chars
    same_as_last = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    features = np.stack([
        np.ones(len(chars)), np.minimum(1, 5 * share(_ODD)), np.minimum(1, 2 * share(_UPPER)), np.minimum(1, 5 * share(_DIGIT)), np.minimum(1, 5 * share(_POINT)),
        _sums(same_as_last, first_word, end_word) / np.maximum(1, line_words), _sums(repeated, first_word, end_word) / np.maximum(1, line_words),
        again, line_words < 4, np.minimum(1, chars / np.maximum(1, line_words) / 20),
        np.minimum(1, line_words / 12), _STOP[data[ends[end_word - 1] - 1]]], axis=1)
    return Described(counts, line_text, line_words, features)


class LineField:
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    def __init__(self):
        self.weights = np.zeros(FEATURES)
        self.steps = np.zeros((2, 2))

    def fit(self, features: np.ndarray, text: np.ndarray, label: np.ndarray, rounds: int = 200, rate: float = 0.1, shrink: float = 1e-3) -> LineField:
        """Raise the likelihood of line labels, given lines sorted by text, by gradient steps with momentum."""
        if not len(text):
            self.weights[0] = 1
            return self
        first = np.flatnonzero(np.diff(text, prepend=-1))
        length = np.diff(np.append(first, len(text)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        at = [first[length > t] + t for t in range(length[0])]  # lines by place; texts that still go on come first
        given = np.zeros((2, 2))
        follows = np.flatnonzero(np.diff(text) == 0)
        np.add.at(given, (label[follows], label[follows + 1]), 1)
        speed = [np.zeros(FEATURES), np.zeros((2, 2))]
        for _ in range(rounds):
            score = np.stack([np.zeros(len(text)), features @ self.weights], axis=1)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, len(at)):
                ahead[at[t]] += np.logaddexp.reduce(ahead[at[t - 1][:len(at[t])], :, None] + self.steps, axis=1)
            pairs = np.zeros((2, 2))
            for t in range(len(at) - 1, 0, -1):
                here, before = at[t], at[t - 1][:len(at[t])]
                joint = ahead[before, :, None] + self.steps + (score[here] + back[here])[:, None, :]
                back[before] = np.logaddexp.reduce(self.steps + (score[here] + back[here])[:, None, :], axis=2)
                joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
                pairs += np.exp(joint).sum(axis=0)
            both = ahead + back
            content = np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))
            for n, (value, slope) in enumerate(((self.weights, features.T @ (label - content)), (self.steps, given - pairs))):
                speed[n] = 0.9 * speed[n] + slope / len(text) - shrink * value
                value += rate * 10 * speed[n] / 2
        return self

    def decode(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The likeliest labels of all lines, text by text (Viterbi)."""
        gain = (features @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        texts, from_0, from_1 = text.tolist(), [0] * len(gain), [0] * len(gain)
        last = [0] * len(gain)
        a = b = 0.0
        for i, g in enumerate(gain):
            if i and texts[i] == texts[i - 1]:
                from_0[i], from_1[i] = int(b + s10 > a + s00), int(b + s11 > a + s01)
                a, b = max(a + s00, b + s10), max(a + s01, b + s11) + g
            else:
                a, b = 0.0, g
            last[i] = int(b >= a)
        labels = last
        for i in range(len(gain) - 2, -1, -1):
            if texts[i] == texts[i + 1]:
                labels[i] = from_1[i + 1] if labels[i + 1] else from_0[i + 1]
        return np.array(labels, dtype=np.int64)


def line_runs(first: int, end: int, most: int) -> list[tuple[int, int]]:
    """At most ``most`` of the lines from ``first`` to ``end``: all in one run, or runs spread evenly from the first line to the last."""
    if end - first <= most:
        return [(first, end)]
    size = min(RUN_LINES, most)
    return [(int(a), int(a) + size) for a in np.linspace(first, end - size, most // size)]


def page_samples(pages: DataFrame, size: int) -> DataFrame:
    """Lines of at most ``size`` web pages (``page_id``, ``html``) as texts, with a byte for each line that says if it is content."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [region_lines(page) for page in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.string()), pa.array(["\n".join(line for line, _ in lines) for lines in found], pa.string()),
                pa.array([bytes(label for _, label in lines) for lines in found], pa.binary())], names=["doc_id", "text", "line_labels"])

    texts = pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
    chosen = pages.select(F.col("page_id").alias("doc_id"), F.lit(0).alias("label"))
    return labelled_sample(texts, chosen, size).mapInArrow(split, "doc_id string, text string, line_labels binary")


def fit_lines(docs: DataFrame, labels: DataFrame, pages: DataFrame | None = None, sample_texts: int = SAMPLE_TEXTS, sample_lines: int = SAMPLE_LINES) -> LineField:
    """Fit a field on the lines of labelled texts and of web pages.

    All lines of a labelled text take its label (``labels``: ``doc_id``,
    ``label``).  Lines of ``pages`` take theirs from the page's markup, so they
    teach the field where boilerplate and content meet within one text.  An
    article can itself be junk: its lines count as content only where a field
    fitted on the labelled texts alone agrees.

    At most ``sample_texts`` texts, as many pages, and ``sample_lines`` lines of
    each, in runs spread over the whole text, are described on the cluster and
    sent to the driver.  Each run is fitted as a sequence of its own.
    """
    drawn = {"from_page": pa.bool_(), "doc_id": pa.string(), "labels": pa.binary(), "lines": pa.binary()}

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                found = describe(data, offsets)
                bounds = np.searchsorted(found.line_text, np.arange(stop - first + 1))
                own = batch.slice(first, stop - first)
                ids, given, whole = (own.column(c).to_pylist() for c in ("doc_id", "line_labels", "label"))
                rows = []
                for n, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    label = given[n] if given[n] is not None else bytes([whole[n]]) * int(end - start)
                    rows += [(given[n] is not None, ids[n], label[a - start:b - start], found.features[a:b].tobytes()) for a, b in line_runs(start, end, sample_lines)]
                columns = zip(*rows) if rows else [[]] * len(drawn)
                yield pa.RecordBatch.from_arrays([pa.array(list(values), kind) for values, kind in zip(columns, drawn.values())], names=list(drawn))

    sample = labelled_sample(docs, labels, sample_texts).select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
    if pages is not None:
        sample = sample.unionByName(page_samples(pages, sample_texts), allowMissingColumns=True)
    else:
        sample = sample.withColumn("line_labels", F.lit(None).cast("binary"))
    rows = sorted(sample.mapInArrow(lines, "from_page boolean, doc_id string, labels binary, lines binary").collect())
    features = np.frombuffer(b"".join(row["lines"] for row in rows)).reshape(-1, FEATURES)
    label = np.frombuffer(b"".join(row["labels"] for row in rows), dtype=np.uint8).astype(np.int64)
    count = [len(row["labels"]) for row in rows]
    text, from_page = np.repeat(np.arange(len(rows)), count), np.repeat(np.array([row["from_page"] for row in rows], dtype=bool), count)
    whole = LineField().fit(features[~from_page], text[~from_page], label[~from_page])
    article = np.flatnonzero(from_page & (label == 1))
    if not len(article):
        return whole
    label[article] = whole.decode(features[article], text[article])
    return LineField().fit(features, text, label)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """Add counts of each text, ``content_share`` and ``content_lines`` to docs.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts
    their characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier one, ``n_repeat_words`` words in
    windows of three that occur more than once.  ``content_lines`` holds a
    label for each line with a word, ``content_share`` the share of words in
    content lines.  Null and empty texts have no words and a share of 0;
    repeated rows are each judged; columns named like an added one are replaced.
    """
    added = T.StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", content_share double, content_lines array<int>")
    own = docs.drop(*added.names)
    kept = own.columns
    schema = T.StructType([*own.schema.fields, *added.fields])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column("text")):
                found = describe(data, offsets)
                labels = field.decode(found.features, found.line_text)
                content = np.bincount(found.line_text, found.line_words * labels, stop - first)
                bounds = np.searchsorted(found.line_text, np.arange(stop - first + 1)).astype(np.int32)
                columns = [*(batch.column(c).slice(first, stop - first) for c in kept), *(pa.array(c) for c in found.counts.T.copy()),
                           pa.array(content / np.maximum(1, found.counts[:, 0])), pa.ListArray.from_arrays(pa.array(bounds), pa.array(labels, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return own.mapInArrow(judge, schema)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document, whether they fail it, and whether it is kept for its share of content."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html")
    judged = judge_lines(docs, fit_lines(docs, quality_labels(spark, folder), pages))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("content_share") >= LEAST_CONTENT_SHARE)).alias("kept"), "content_share")
