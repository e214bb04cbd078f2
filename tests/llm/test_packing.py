"""Packing against placing piece by piece, and id matrices by an exact round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from txnpulse.llm.packing import pack_texts, plan_packing
from txnpulse.llm.token_ids import encoder, vocabulary_path
from txnpulse.llm.token_matrices import packed_matrices

from .corpus import SCHEMA, odd_documents


def placed_one_by_one(lengths: list[int], capacity: int) -> int:
    """How many sequences best-fit decreasing opens, by looking through all of them for each piece."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms[rooms.index(min(fitting))] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_placing_each_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 50, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 300))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = plan_packing(counts, capacity)
    places = defaultdict(list)
    for length, count in counts.items():
        own = plan[plan[:, 0] == length]
        own = own[np.argsort(own[:, 1])]
        for rank in range(count):
            _, first, sequence, each, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            places[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    assert len(places) == placed_one_by_one(lengths, capacity)
    for segments in places.values():
        end = 0
        for offset, length in sorted(segments):
            assert offset == end
            end += length
        assert end <= capacity


def plain_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_hold_all_ids_in_gapless_sequences(spark):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", offset int").repartition(3)
    found = pack_texts(docs, vocabulary_path("word_bpe_49k.json"), end_id=1).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = plain_ids(text)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want.append((doc_id, piece, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())))
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found), key=key) == sorted(want, key=key)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(sequences) == placed_one_by_one([r.length for r in found], 4096)
    for segments in sequences.values():
        segments.sort()
        assert [offset for offset, _ in segments] == [sum(n for _, n in segments[:i]) for i in range(len(segments))]
        assert sum(n for _, n in segments) <= 4096


def test_cached_words_have_the_ids_of_whole_texts():
    rng = random.Random(5)
    alphabet = ["a", "B", "é", "é", "ﬁ", "日", "ا", "9", "½", ".", ",,", "#", "'", "_", "​", " ", "\x85", "\t", "\n", " ", "  ", "İ", "ß", "🙂", "-", "\x00", " ", "ª", "²", "\u0958"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(1500)]
    found = encoder(vocabulary_path("word_bpe_49k.json")).encode_all(texts)
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [e.ids for e in plain]


def test_matrices_give_back_every_text(spark):
    rows = [r for r in odd_documents(2) if r[0] is not None]
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    matrix = packed_matrices(spark.createDataFrame(rows, SCHEMA), path, end_id=50_256, capacity=1024).collect()
    pieces = defaultdict(list)
    for row in matrix:
        ids, positions = (np.frombuffer(row[c], dtype="<u2") for c in ("ids", "positions"))
        assert len(ids) == len(positions) == 1024 and row.segment_ends[0] == 0 and row.segment_ends[-1] == row.n_tokens
        assert not ids[row.n_tokens:].any() and not positions[row.n_tokens:].any()
        for doc_id, piece, start, end in zip(row.doc_ids, row.pieces, row.segment_ends, row.segment_ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces[doc_id, piece].append(ids[start:end])
    texts = defaultdict(str)
    copies = {doc_id: len(found) for (doc_id, piece), found in pieces.items() if piece == 0}
    for doc_id in copies:
        ids = np.concatenate([pieces[doc_id, piece][0] for piece in range(sum(d == doc_id for d, _ in pieces))])
        assert ids[-1] == 50_256
        texts[doc_id] = encoder(path).decode(ids[:-1])
    assert texts == {r[0]: r[1] or "" for r in rows}
    assert sum(copies.values()) == len(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_texts(empty, vocabulary_path("word_bpe_49k.json"), end_id=1).count() == 0
    assert packed_matrices(empty, vocabulary_path("byte_bpe_50k.tiktoken"), end_id=50_256).count() == 0
