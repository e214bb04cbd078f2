"""Line labelling and counts against plain Python, gradients against differences, both models on held-out texts."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnpulse.llm.page_text import region_lines
from txnpulse.llm.quality_classifier import CHUNK, ByteNetwork, document_quality, fit_network, quality_labels, score_texts
from txnpulse.llm.quality_rules import FEATURES, LineField, document_rules, fit_lines, judge_lines, line_runs

from .corpus import SCHEMA, odd_documents


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(found, found[1:], found[2:]))
    hit = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_counts_equal_plain_python(spark):
    rows = odd_documents(6) + [(900, "a b c a b c # $ <x>\na b c\na b c\n a b c", "en", "web", 3)]
    found = judge_lines(spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", n_words int"), LineField()).collect()
    key = lambda r: tuple(map(str, r))
    want = sorted(((r[0], *plain_counts(r[1])) for r in rows), key=key)
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found), key=key) == want


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    field = LineField()
    for _ in range(40):
        field.weights, field.steps = rng.normal(size=FEATURES), rng.normal(size=(2, 2))
        sizes = rng.integers(1, 7, 3)
        features, text = rng.normal(size=(sizes.sum(), FEATURES)), np.repeat(np.arange(3), sizes)
        found = field.decode(features, text)
        for t in range(3):
            gain = features[text == t] @ field.weights
            total = lambda labels: sum(g for g, x in zip(gain, labels) if x) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))
            assert tuple(found[text == t]) == max(product((0, 1), repeat=len(gain)), key=total)


def test_network_gradients():
    rng = np.random.default_rng(2)
    net = ByteNetwork(filters=4, width=3)
    net.weights = {k: v.astype(np.float64) + 0.1 for k, v in net.weights.items()}
    chunks, text, label = rng.integers(0, 256, (5, CHUNK)).astype(np.uint8), np.array([0, 0, 1, 2, 2]), np.array([1, 0, 1])

    def loss() -> float:
        logit = np.bincount(text, net.chunk_scores(chunks)) / np.bincount(text)
        return float(np.mean(np.log1p(np.exp(-logit)) * label + np.log1p(np.exp(logit)) * (1 - label)))

    slopes = net.gradients(chunks, text, label)
    for name, values in net.weights.items():
        for at in rng.integers(0, values.size, 12):
            before, step = values.flat[at], 1e-5
            values.flat[at] = before + step
            high = loss()
            values.flat[at] = before - step
            low = loss()
            values.flat[at] = before
            assert slopes[name].flat[at] == pytest.approx((high - low) / (2 * step), abs=1e-5)


def test_every_row_gets_a_score_from_all_its_bytes(spark):
    rows = odd_documents(8)
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", score string")
    found = score_texts(docs, ByteNetwork()).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    long = "plain text " * 3000
    ends = [(1, long, None, None, None), (2, long[:-300] + "#!" * 150, None, None, None)]
    one, other = (r.score for r in score_texts(spark.createDataFrame(ends, SCHEMA), ByteNetwork()).orderBy("doc_id").collect())
    assert one != other


def test_without_labels_scores_are_even(spark):
    docs, empty = spark.createDataFrame(odd_documents(9), SCHEMA), spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in score_texts(docs, fit_network(docs, empty)).select("score").distinct().collect()} == {0.5}
    assert judge_lines(docs, fit_lines(docs, empty)).count() == len(odd_documents(9))
    nothing = spark.createDataFrame([], SCHEMA)
    assert score_texts(nothing, ByteNetwork()).count() == judge_lines(nothing, LineField()).count() == 0


def test_models_agree_with_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = judged.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    kept = document_rules(spark, folder).where("not base_failed").join(labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2), "doc_id")
    by_label = {r.quality: r.kept for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert by_label[1] >= 0.95 and by_label.get(0, 0) <= 0.3


def test_lines_are_learned_from_whole_texts(spark):
    start = [f"plain words of line {chr(97 + n % 26)}" for n in range(50)]
    docs = [(n, "\n".join(start + ([f"### $$$ {chr(97 + m % 26)} ***" for m in range(50)] if n % 2 else start))) for n in range(20)]
    field = fit_lines(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(n, 1 - n % 2) for n, _ in docs], "doc_id long, label int"))
    assert field.weights[1] < -0.5
    assert [line_runs(5, 45, 40), line_runs(0, 100, 40), line_runs(0, 9, 3)] == [[(5, 45)], [(0, 10), (30, 40), (60, 70), (90, 100)], [(0, 3)]]


def test_markup_labels_lines():
    page = ('<body>outside<nav><ul><li><a href="/x">One</a> two</li><li> </li></ul></nav><div class="box ad"><div>Buy</div> now</div>'
            '<article><h1>Title &amp; more</h1><p>Text <b>goes<br>on</p><aside>See also</aside>end</article><footer>Made by')
    assert region_lines(page) == [("One two", 0), ("Buy", 0), ("now", 0), ("Title & more", 1), ("Text goes", 1), ("on", 1), ("See also", 0), ("end", 1), ("Made by", 0)]
    assert region_lines("") == region_lines("</nav><p>no region") == []


def test_boilerplate_around_content_is_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    field = fit_lines(docs, quality_labels(spark, folder), pages)
    content = ["The harbour was quiet that morning, and the boats lay still beside the long stone wall until the wind turned.",
               "Nobody had expected the letter to arrive so early, but it changed the plans of the whole family within an hour.",
               "They walked along the river for a while, talked about the old mill, and returned home before the rain began.",
               "The shop at the corner had been closed since the spring, though its owner still swept the steps every Monday.",
               "Her brother wrote that the bridge would open again in the summer, if the council could agree on who should pay.",
               "It was the third winter without snow, and the children had long stopped asking when they could use the sledge.",
               "A train passed behind the gardens at noon, so slowly that one could read the names painted on every wagon."]
    menu = ["Home", "News", "Contact", "Login", "Search", "Help"]
    text = "\n".join(menu + content + menu)
    found = judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"), field).first()
    assert found.content_lines == [0] * 6 + [1] * 7 + [0] * 6
    assert found.content_share == sum(len(line.split()) for line in content) / len(text.split())
