"""The recurrent network against differences, a plain forward pass and held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnpulse.llm.toxicity import STEP, WINDOW, GatedNetwork, Words, document_toxicity, fit_network, score_toxicity, window_words

from .corpus import SCHEMA, odd_documents


def encoded(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def random_network(seed: int = 1) -> GatedNetwork:
    rng, net = np.random.default_rng(seed), GatedNetwork(width=3, units=4)
    net.weights = {k: rng.normal(size=v.shape) * 0.5 for k, v in net.weights.items()}
    return net


def plain_logit(net: GatedNetwork, vectors: list[np.ndarray]) -> float:
    """One window, word by word."""
    w, n, sigmoid = net.weights, net.units, lambda x: 1 / (1 + np.exp(-x))

    def read(way: str, given: list[np.ndarray]) -> list[np.ndarray]:
        state, states = np.zeros(n), []
        for x in given:
            into, own = x @ w[f"{way}_in"] + w[f"{way}_bias"], state @ w[f"{way}_own"]
            update, reset = sigmoid(into[:n] + own[:n]), sigmoid(into[n:2 * n] + own[n:2 * n])
            state = (1 - update) * state + update * np.tanh(into[2 * n:] + reset * own[2 * n:])
            states.append(state)
        return states

    states = [np.concatenate(both) for both in zip(read("ahead", vectors), read("back", vectors[::-1])[::-1])]
    weights = [math.exp(s @ w["attention"]) for s in states]
    pooled = sum((a * s for a, s in zip(weights, states)), np.zeros(2 * n)) / max(sum(weights), 1e-9)
    return float(pooled @ w["out"] + w["bias"][0])


def test_scores_equal_reading_word_by_word():
    texts = ["", "one", "Two words", " ".join(f"w{n % 37} ÄÖ{n % 5}" for n in range(70)), "x " * WINDOW, "y " * (WINDOW + 1)]
    net = random_network()
    for text, score in zip(texts, net.scores(*encoded(*texts))):
        words = Words(*encoded(text))
        vectors = net.word_vectors(words.word, words.piece, words.piece_of)[words.at]
        starts = range(0, max(1, len(vectors) - WINDOW + STEP), STEP)
        highest = max(plain_logit(net, list(vectors[s:s + WINDOW])) for s in starts)
        assert score == pytest.approx(1 / (1 + math.exp(-highest)), abs=1e-5)


def test_gradients():
    net, rng = random_network(2), np.random.default_rng(3)
    words = Words(*encoded("some plain words to read", "other words " * 30, "third"))
    windows = window_words(words)[1]
    label, given = np.arange(len(windows)) % 2, (words.word, words.piece, words.piece_of)

    def loss() -> float:
        logit = net.window_scores(net.word_vectors(*given), windows)
        return float(np.mean(np.log1p(np.exp(-logit)) * label + np.log1p(np.exp(logit)) * (1 - label)))

    slopes = net.gradients(given, windows, label)
    for name, values in net.weights.items():
        for at in {int(np.abs(slopes[name]).argmax()), *rng.integers(0, values.size, 6).tolist()}:
            before, step = values.flat[at], 1e-2
            values.flat[at] = before + step
            high = loss()
            values.flat[at] = before - step
            low = loss()
            values.flat[at] = before
            assert slopes[name].flat[at] == pytest.approx((high - low) / (2 * step), abs=1e-4)


def test_odd_rows_and_the_ends_of_long_texts(spark):
    rows = odd_documents(8)
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", toxicity string")
    found = score_toxicity(docs, random_network()).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity <= 1 for r in found)
    assert len({r.toxicity for r in found if not (r.text or "").strip()}) == 1
    assert score_toxicity(spark.createDataFrame([], SCHEMA), random_network()).count() == 0
    # Made up for this test: half of the texts hold one word that the others never use.
    texts = [("calm words " * 20 + ("vilest " if n % 2 else "calm ") + "words " * 20, n % 2) for n in range(80)]
    labels = spark.createDataFrame([(n, y) for n, (_, y) in enumerate(texts)], "doc_id long, label int")
    net = fit_network(spark.createDataFrame([(n, t) for n, (t, _) in enumerate(texts)], "doc_id long, text string"), labels)
    clean, toxic = net.scores(*encoded("calm words " * 5000, "calm words " * 5000 + "vilest " + "words " * 20))
    assert clean < 0.5 <= toxic


def test_without_labels_scores_are_even(spark):
    docs, empty = spark.createDataFrame(odd_documents(9), SCHEMA), spark.createDataFrame([], "doc_id long, label int")
    assert {r.toxicity for r in score_toxicity(docs, fit_network(docs, empty)).collect()} == {0.5}


def test_agrees_with_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    caught = {r.toxic: r.caught for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("caught")).collect()}
    assert caught[1] >= 0.8 and caught[0] <= 0.03
