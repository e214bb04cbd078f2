"""Small made-up corpora with odd rows: nulls, empty and very long texts, copies and repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "vo", "xi", "é", "ß", "日本"]


def words(rng: random.Random, count: int, kinds: int = 400) -> list[str]:
    made = []
    for _ in range(count):
        n = int(rng.paretovariate(0.7)) % kinds
        made.append("".join(SYLLABLES[(n // 11 ** i + i) % 11] for i in range(1 + n % 3)))
    return made


def prose(rng: random.Random, count: int) -> str:
    out = []
    for word in words(rng, count):
        out.append(word.capitalize() if rng.random() < 0.1 else word)
        out.append(rng.choice([" "] * 12 + ["\n", ", ", ".  ", "\t", ".\n\n"]))
    return "".join(out)


def odd_documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Texts of many lengths with near copies among them, followed by odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([1, 2, 5, 20, 60, 200])) for _ in range(count)]
    for n in range(count // 2):
        copy = texts[rng.randrange(count)].split(" ")
        for _ in range(n % 4):
            copy[rng.randrange(len(copy))] = rng.choice(["changed", "", "Two words"])
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "ONE", "\n\n", "a b", prose(rng, 20_000), "é" * 5_000, "same line\n" * 300, " wide space\x00 nul"]
    rows = [(n * 3 + 1, text, "en", "web", None if text is None else len(text)) for n, text in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, texts[1], None, None, None), (None, None, None, None, None)]
