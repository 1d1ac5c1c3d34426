"""URL filter: all wildcard rules simulated at once by one bit-parallel automaton.

Every rule is a glob over the canonical URL (host, then path).  The globs'
characters are packed side by side into words of 64 bits, the masks of the
Shift-And algorithm; one shift, two ands and an or advance every rule over one
character.  Within a batch, all URLs advance together as NumPy vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: URLs advanced together.
BLOCK = 8_192


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"]


#: Globs for URLs that no rule covers: hosts of betting and adult sites, with a path and without one.
UNWANTED = tuple(f"*{name}*{path}" for name in ("free-bets", "casino", "gambling", "porn", "xxx") for path in ("/**", ""))


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class WildcardAutomaton:
    """Matches whole byte strings against globs.

    ``*`` stands for any run without ``/``, ``**`` for any run; every other
    character stands for itself.
    """

    def __init__(self, globs: Sequence[str]):
        steps: list[tuple[int | None, str]] = []  # a state: the byte that leads to it, the wildcard that keeps it
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(steps))
            steps.append((None, ""))
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    run = 2 if data[i : i + 2] == b"**" else 1
                    steps[-1] = (steps[-1][0], max(steps[-1][1], "*" * run))
                    i += run
                else:
                    steps.append((data[i], ""))
                    i += 1
            self.last.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for state, (byte, wildcard) in enumerate(steps):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is None:
                self.start[word] |= bit
            else:
                self.enter[byte, word] |= bit
            if wildcard:
                self.stay[:, word] |= bit
                if wildcard == "*":
                    self.stay[ord("/"), word] &= ~bit

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text, a column per glob: whether the glob matches all of the text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        one, carry = np.uint64(1), np.uint64(63)
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(live):  # the first n texts are longer than i
            byte, now = data[begin[:n] + i], state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> carry
            state[:n] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.last)), bool)
        for glob, last in enumerate(self.last):
            found[order, glob] = (state[:, last // 64] >> np.uint64(last % 64)) & one != 0
        return found


def judge(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    The longest fitting rule decides; without one, ``rule`` is null and the
    ``unwanted`` globs block, anything else is allowed.  A null URL, or one
    without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    globs = [glob for rule in ranked for glob in rule.globs()]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton([*globs, *unwanted])
        names = np.array([*(r.name for r in ranked), None], object)
        verdicts = np.array([*(r.verdict for r in ranked), ""], object)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                texts = [(h + p).encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
                found = automaton.matches(texts)
                fits = found[:, 0 : len(globs) : 2] | found[:, 1 : len(globs) : 2]
                rule = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(texts), int)
                other = np.where(found[:, len(globs) :].any(axis=1), "block", "allow")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names[rule], pa.string()), pa.array(np.where(rule < len(ranked), verdicts[rule], other), pa.string())],
                    names=[*batch.schema.names, "rule", "verdict"],
                )

    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return rows.mapInArrow(match, f"`{key}` {rows.dtypes[0][1]}, host string, path string, rule string, verdict string")
