"""Spelling variants: words that differ by one letter, led back to their common form.

Words one edit apart have nearly the same letter counts, and products of blocks
of letter counts (Gram matrices) give the squared distances of many pairs at
once: 2 for a replaced letter, 1 for an inserted one.  The few pairs left are
checked letter by letter.

Blocks hold words of one length and the next that share a half: an edit leaves
either the first or the second half of the shorter word as it was.  Halves that
very many words share are dealt out in pairs of blocks, so no task holds more
than two blocks of a half.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.token_ids import text_slices
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged

#: A Latin-1 text's bytes: letters kept, A-Z in lower case, anything else a space.
LETTER_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: One word in so many loses a letter: planted misspellings, whose true forms are known.
MISSPELL_EVERY = 199
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word's form is at least so many times as frequent as the word.
FORM_FACTOR = 5
#: Words of one half per block; words compared at once; words counted before a task passes them on.
BLOCK, TILE, HELD_WORDS = 1_024, 1_024, 500_000
#: Frequencies grow fivefold with every form, so 64-bit counts allow 27 in a row: 2**5 steps reach them all.
MAX_DOUBLINGS = 5


def words(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A-Z and U+00C0 to U+00FF) as Latin-1 bytes, only A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTER_BYTES).split() if text else []


def misspelt(word: bytes, start: int) -> bytes:
    """The word as this document writes it; ``start`` is the checksum of the document's key and a colon."""
    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    if h % MISSPELL_EVERY:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words long and frequent enough.

    In every document, one word in ``MISSPELL_EVERY`` loses a letter, chosen by
    the word and the document's key.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"]
            )
            held.clear()
            return out

        for batch, texts in text_slices(batches):
            for name, value in zip(batch.column(0).to_pylist(), texts, strict=True):
                start = zlib.crc32(f"{name}:".encode())
                for word, n in Counter(words(value)).items():
                    written = misspelt(word, start)
                    if len(written) >= MIN_LETTERS:
                        held[written] += n
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    rows = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _halves(word: Column) -> Column:
    """The halves under which a word meets its near words, as the shorter and as the longer of two."""
    size = F.length(word)

    def under(short: Column) -> list[Column]:
        cut = F.floor(short / 2).cast("int")
        rest = short - cut
        return [
            F.struct(short.alias("short"), F.lit(True).alias("first"), F.substring(word, F.lit(1), cut).alias("half")),
            F.struct(short.alias("short"), F.lit(False).alias("first"), F.substring(word, size - rest + 1, rest).alias("half")),
        ]

    return F.array(*under(size), *under(size - 1))


def _groups(counted: DataFrame) -> DataFrame:
    """Blocks of words that may be near: ``short``, ``first`` and the ``members`` with their ``n`` and ``side``.

    A half that more than ``BLOCK`` words share is cut into blocks by hash, and
    each two blocks form a group, whose words are only compared across sides.
    """
    keyed = counted.select("word", "n", F.inline(_halves(F.col("word")))).where(F.col("short") >= MIN_LETTERS)
    by = ["short", "first", "half"]
    sizes = keyed.groupBy(*by).count().where("count > 1")
    large = broadcast_if_small(staged(sizes.where(F.col("count") > BLOCK).select(*by, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "spelling"))
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(large, by, "left")
        .withColumn("blocks", blocks)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*by, "word", "n", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"), (F.col("mine") > F.col("other")).alias("side"))
    )
    members = F.collect_list(F.struct("word", "n", "side")).alias("members")
    return dealt.groupBy(*by, "a", "b").agg(members).where(F.size("members") > 1).select("short", "first", (F.col("a") != F.col("b")).alias("across"), "members")


class Tile:
    """Words of several groups, compared all at once."""

    def __init__(self):
        self.words: list[bytes] = []
        self.n: list[int] = []
        self.facts: list[tuple[int, int, bool, bool, bool]] = []  # group, short length, first half, across sides, side

    def add(self, group: int, short: int, first: bool, across: bool, members: list[dict]) -> None:
        for m in members:
            self.words.append(m["word"].encode("latin-1"))
            self.n.append(m["n"])
            self.facts.append((group, short, first, across, m["side"]))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are one edit apart, the shorter (or earlier) first."""
        size = np.array([len(w) for w in self.words])
        group, short, first, across, side = np.array(self.facts).T
        # One row of letters per word, set left (for what both begin with) and set right (for what both end with).
        width = int(size.max())
        letters = np.frombuffer(b"".join(self.words), np.uint8)
        row = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(size) - size, size)
        left, right = np.zeros((2, len(size), width), np.uint8)
        left[row, at] = letters
        right[row, (width - size)[row] + at] = letters
        kinds, column = np.unique(letters, return_inverse=True)
        counts = np.bincount(row * len(kinds) + column, minlength=len(size) * len(kinds)).reshape(len(size), -1).astype(np.float32)
        gram = counts @ counts.T
        length = np.diag(gram)
        distance = length[:, None] + length[None, :] - 2 * gram
        longer = size[None, :] - size[:, None]
        # Distance 2 within a length, 1 to the next; only pairs whose shorter word has the group's length.
        near = ((longer == 0) & (distance == 2)) | ((longer == 1) & (distance == 1))
        near &= (group[:, None] == group[None, :]) & (size == short)[:, None]
        near &= (across == 0)[:, None] | (side[:, None] != side[None, :])
        a, b = np.nonzero(near)
        once = (size[a] != size[b]) | (a < b)
        a, b = a[once], b[once]
        begins = np.logical_and.accumulate(left[a] == left[b], axis=1).sum(axis=1)
        ends = np.logical_and.accumulate((right[a] == right[b])[:, ::-1], axis=1).sum(axis=1)
        edit = np.minimum(begins, size[a]) + np.minimum(ends, size[a]) >= size[a] - (size[a] == size[b])
        # Pairs that share both halves meet under the first one only.
        edit &= (first[a] == 1) | (begins < size[a] // 2)
        return a[edit], b[edit]


def near_words(counted: DataFrame) -> DataFrame:
    """Per word with near words: their number ``n_near`` and the most frequent one, ``best`` (``minus_n``, ``word``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(tile: Tile) -> pa.RecordBatch:
            a, b = tile.pairs()
            word, other = np.append(a, b).tolist(), np.append(b, a).tolist()
            text = [w.decode("latin-1") for w in tile.words]
            return pa.RecordBatch.from_arrays(
                [pa.array([text[i] for i in word], pa.string()), pa.array([-tile.n[i] for i in other], pa.int64()), pa.array([text[i] for i in other], pa.string())],
                names=["word", "minus_n", "near"],
            )

        tile, group = Tile(), 0
        for batch in batches:
            for short, first, across, members in zip(*batch.columns, strict=True):
                if tile.words and len(tile.words) + len(members) > TILE:
                    yield result(tile)
                    tile = Tile()
                group += 1
                tile.add(group, short.as_py(), first.as_py(), across.as_py(), members.as_py())
        if tile.words:
            yield result(tile)

    found = _groups(counted).mapInArrow(compare, "word string, minus_n long, near string")
    return found.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("minus_n", F.col("near").alias("word"))).alias("best"))


def _roots(formed: DataFrame) -> DataFrame:
    """``word`` and ``root`` of the words that have a form: the last word that their forms lead to."""
    roots = formed.select("word", F.col("form").alias("root"))
    for _ in range(MAX_DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def variants(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word.

    Words are near if one inserted, deleted or replaced letter makes one into
    the other.  A word's ``form`` is its most frequent near word (ties: the
    smallest), if that is at least ``FORM_FACTOR`` times as frequent; ``root``
    is where the forms lead, the word itself without one.  Repeated documents
    count each, null and empty texts not at all, and a null key counts as an
    empty one.  An empty table gives no rows.
    """
    counted = staged(word_counts(docs, key, text), "spelling-words")
    near = near_words(counted)
    is_form = -F.col("best.minus_n") >= FORM_FACTOR * F.col("n")
    words_ = staged(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(words_.where("form is not null"))
    return words_.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
