"""Small corpora made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, secret string, shard int, part string, mix_pass int, key string, n int"
WORDS = {
    "en": "the of and to in is that for was with river stone winter garden letter morning bridge".split(),
    "de": "der die und das nicht ist mit ein auf eine fluss stein garten brief morgen über straße".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", ",", "."]) for _ in range(n))


def row(doc_id, text, lang="en", source="src1"):
    """A document beside columns whose names the operators use themselves."""
    return (doc_id, text, lang, source, len(text or ""), 0.5, "x", 7, "y", 3, "k", 9)


def documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """Plain documents, copies, near copies and odd ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(["en", "de"])
        rows.append(row(i, sentence(rng, lang, rng.randint(1, 120)), lang, rng.choice(["src1", "src1", "src2", None])))
    base = sentence(rng, "en", 90)
    words = base.split(" ")
    for i in range(n, n + 12):  # near copies with a word changed here and there
        changed = list(words)
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(changed))] = f"edit{rng.randrange(50)}"
        rows.append(row(i, " ".join(changed)))
    odd = [None, "", " \t\n", "!!! ... 123", "one", "ONE", "a b  c\td", base, base.upper(), "é ü ß " * 9, "word " * 30_000, "a   b \n \n c  ", "<|endoftext|> x"]
    return rows + [row(1000 + i, text, None if i % 3 == 0 else "en", None if i % 2 else "src2") for i, text in enumerate(odd)]
