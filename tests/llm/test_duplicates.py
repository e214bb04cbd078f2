"""Near-duplicate groups and repeated lines against comparing all pairs."""

import re
from itertools import combinations

import pytest

from txnpulse.llm import line_duplicates
from txnpulse.llm.graph_components import components
from txnpulse.llm.line_duplicates import remove_repeated_lines
from txnpulse.llm.near_duplicates import group_near_duplicates
from txnpulse.llm.shared_tables import written

from .corpus import SCHEMA, odd_documents


def smallest_reachable(nodes, links) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text: str | None, size: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("size,seed", [(2, 1), (5, 3)])
def test_groups_equal_comparing_all_pairs(spark, size, seed):
    rows = odd_documents(seed, 90)
    found = group_near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", component_id int"), size).collect()
    sets = {doc_id: shingles(text, size) for doc_id, text, *_ in rows if doc_id is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = smallest_reachable(sets, links)
    assert any(n != m for n, m in group.items())
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(1, n) for n in range(2, 60)] + [(7, 7), (8, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({n for link in links for n in link}, links)


def without_repeats(rows: list[tuple]) -> dict:
    """Each text without lines that are similar to any earlier line."""
    lines = sorted({(doc_id, n, line) for doc_id, text, *_ in rows if doc_id is not None and text is not None for n, line in enumerate(text.split("\n"))})
    sets = [(doc_id, n, {w for w in line.split(" ") if w}) for doc_id, n, line in lines]
    removed = set()
    for i, (doc_id, n, own) in enumerate(sets):
        if own and any(other and 100 * len(own & other) >= 80 * len(own | other) for _, _, other in sets[:i]):
            removed.add((doc_id, n))
    return {doc_id: text and "\n".join(line for n, line in enumerate(text.split("\n")) if (doc_id, n) not in removed) for doc_id, text, *_ in rows}


def test_lines_equal_comparing_all_pairs(spark):
    rows = [r for r in odd_documents(4, 50) if r[1] is None or len(r[1]) < 30_000]
    found = remove_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", removed_lines string")).collect()
    want = without_repeats(rows)
    assert len(found) == len(rows) and any(r.removed_lines for r in found)
    for r in found:
        if r.doc_id is not None:
            assert r.text == want[r.doc_id]


def test_a_text_of_very_many_lines(spark):
    lines = [f"line number {n} of a long text" if n % 3 else "said again and again" for n in range(100_000)]
    other = ["some other text", lines[-2], "said again and again", "its end"]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(other))], "doc_id long, text string"), 100).collect()}
    assert found[1].text.split("\n") == lines[:1] + [line for line in lines if line != lines[0]]
    assert found[2].text == "some other text\nits end" and found[2].removed_lines == [1, 2]


def test_near_copies_unlike_the_earliest_line_are_not_all_paired(spark, monkeypatch):
    # The earliest line lacks the most frequent words, by which lines are not looked up.
    common = [f"word{n}" for n in range(18)] + [f"word{n}" for n in range(15, 18)] * 3
    texts = [" ".join(common[:15])] + [" ".join([*common, f"own{n}"]) for n in range(400)]
    sizes = []

    def counted(df, name):
        table = written(df, name)
        if name == "line-pairs":
            sizes.append(table.count())
        return table

    monkeypatch.setattr(line_duplicates, "written", counted)
    monkeypatch.setattr(line_duplicates, "HOT_SHARE", 1)
    found = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sorted(doc_id for doc_id, lines in found.items() if not lines) == [0, 1]
    assert sum(sizes) < 10 * len(texts)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert group_near_duplicates(empty).count() == 0
    assert remove_repeated_lines(empty).count() == 0
