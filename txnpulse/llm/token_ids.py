"""Token ids of texts, by public vocabulary files that each worker loads once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level vocabularies in rank files split a text before merging."""

CACHED_WORDS = 700_000
CACHED_WORD_CHARS = 64
RUNS_AT_ONCE = 500
TAIL = ".,;:!?#*$%&|()-"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SpacedEncoder:
    """Encodes with a ``tokenizers`` file whose tokens never cross white space.

    Such a vocabulary drops white space, so the ids of a text are those of its
    space-separated words in a row.  Ids of recurring words are kept, up to a
    fixed number of words, which makes encoding several times faster.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.first, self.size, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new words.

        White space and punctuation always end a letter run, so a letter run
        with a tail of punctuation has the ids of the run and of the tail.
        Letters that normalise to a letter and a mark don't count: the mark
        joins the tail.
        """
        tailed = []
        for word in words:
            run = word.rstrip(TAIL)
            if run != word and normalize("NFC", run).lower().isalpha():
                tailed.append((word, run, word[len(run):]))
        whole = words.difference(word for word, _, _ in tailed)
        whole.update(part for _, run, tail in tailed for part in (run, tail) if part not in self.known)
        runs = [word for word in whole if word.isalpha()]
        for i in range(0, len(runs), RUNS_AT_ONCE):
            self._encode_runs(runs[i:i + RUNS_AT_ONCE])
        self._encode_each([word for word in whole if not word.isalpha()])
        self._join_new()
        if tailed:
            parts = np.array([(self.known[run], self.known[tail]) for _, run, tail in tailed])
            self._keep([word for word, _, _ in tailed], self.size[parts].sum(axis=1), self._gather(parts.ravel()))
            self._join_new()

    def _encode_runs(self, runs: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(runs), add_special_tokens=False)
        size = np.bincount(np.array(found.word_ids, dtype=np.int64))
        if len(size) == len(runs):
            self._keep(runs, size, np.array(found.ids, dtype=np.uint32))
        else:  # a letter that normalises to several characters has split a run
            self._encode_each(runs)

    def _encode_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self._keep(words, size, np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum())))

    def _keep(self, words: list[str], size: np.ndarray, ids: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.new.append((size, ids))

    def _join_new(self) -> None:
        sizes = np.concatenate([size for size, _ in self.new])
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.ids = np.concatenate([self.ids, *(ids for _, ids in self.new)])
        self.new = []

    def _gather(self, at: np.ndarray) -> np.ndarray:
        """Ids of known words, in a row."""
        size = self.size[at]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.first[at] - ends + size, size) + np.arange(ends[-1])]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Longer words than usual are kept only for this call."""
        if len(self.known) > CACHED_WORDS or len(self.ids) > CACHED_WORDS * CACHED_WORD_CHARS:
            self._forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            self._learn(new)
        out = []
        for words in split:
            out.append(self._gather(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))))
        return out


class ByteEncoder:
    """Encodes with a byte-level rank file; decoding gives back every text exactly."""

    def __init__(self, path: str):
        import tiktoken

        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.encoding = tiktoken.Encoding(path, pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(text), dtype=np.uint32) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


@lru_cache(maxsize=2)
def encoder(path: str) -> SpacedEncoder | ByteEncoder:
    """The encoder for a vocabulary file, loaded once per worker process."""
    return ByteEncoder(path) if path.endswith(".tiktoken") else SpacedEncoder(path)
