"""Token files: ids of whole documents, compressed by an adaptive range coder.

**Model.** Before each id, the last one seen after the same two ids (order 2)
and the last one seen after the same id (order 1) are predictions, each
weighted by how often such predictions came true so far.  What weight is left
goes to an order-0 model, adaptive frequencies of id classes.  The mixture
drives a range coder.

**Blocks.** Every block of ``BLOCK_IDS`` ids starts with a fresh model and
carries a checksum of its ids, so blocks decode alone and damage is noticed.
A file row holds the blocks of a few whole documents.

**Speed.** A block is sequential but blocks are independent: many are coded in
step, as NumPy vectors with one element per block.

**Container.** Blocks lie in Parquet files, which any store that Spark reaches
can hold; ``part`` and ``at`` number the rows in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.token_ids import text_slices, word_tokenizer

BLOCK_IDS = 4_096
#: Blocks coded in step, and ids per file row (a longer document has a row of its own).
LANES, ROW_IDS = 2_048, 65_536
#: Slots of the remembered successors per order.
SLOTS = 4_096
#: Ids that the format can hold are below this.
ID_LIMIT = 1 << 17
#: What an id adds to the frequency of its class.
STEP = 14

_U = np.uint64
HALF, LOW_HALF = _U(32), _U(0xFFFFFFFF)
_BIT_LENGTH = np.frexp(np.arange(ID_LIMIT))[1]
#: Ids below 1,024 in classes of 16, larger ones in 16 classes per power of two.
_WIDTH_BITS = np.where(_BIT_LENGTH <= 10, 4, _BIT_LENGTH - 5)
CLASS_OF = np.where(_BIT_LENGTH <= 10, np.arange(ID_LIMIT) >> 4, 64 + (_BIT_LENGTH - 11) * 16 + (np.arange(ID_LIMIT) >> _WIDTH_BITS) - 16)
CLASS_FIRST = np.flatnonzero(np.diff(CLASS_OF, prepend=-1))
CLASS_BITS = _WIDTH_BITS[CLASS_FIRST].astype(np.uint64)
CLASSES = len(CLASS_FIRST)
#: Class frequencies take up the coded ids every so many steps.
REFRESH = 32
_COLUMNS = 256  # of the table that ``find`` halves; more than there are classes


class Frequencies:
    """Adaptive class frequencies per lane."""

    def __init__(self, lanes: int):
        self.total, self.recent, self.first = CLASSES, [], np.arange(lanes) * CLASSES
        self.counts = np.ones((lanes, CLASSES), np.int32)
        self.below = np.full((lanes, _COLUMNS), 1 << 30, np.int32)  # summed frequencies of the classes before
        self.refresh()

    def refresh(self) -> None:
        self.below[:, 0] = 0
        np.cumsum(self.counts, axis=1, out=self.below[:, 1 : CLASSES + 1])

    def interval(self, lane: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First value and width of each lane's class."""
        at, below = lane * _COLUMNS + kind, self.below.ravel()
        first = below[at]
        return first.astype(_U), (below[at + 1] - first).astype(_U)

    def find(self, lane: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The class whose interval holds each lane's value."""
        start, below, jump = lane * _COLUMNS, self.below.ravel(), _COLUMNS // 2
        at = start.copy()
        while jump:
            at += (below[at + jump] <= value) * jump
            jump //= 2
        return at - start

    def add(self, kind: np.ndarray) -> None:
        """Count a class in each of the first lanes."""
        self.recent.append(kind + self.first[: len(kind)])
        if len(self.recent) == REFRESH:
            self.counts += STEP * np.bincount(np.concatenate(self.recent), minlength=self.counts.size).reshape(self.counts.shape).astype(np.int32)
            self.total, self.recent = self.total + STEP * REFRESH, []
            # lanes that ended keep fewer counts, and are not coded again
            self.refresh()


class Models:
    """The adaptive state of many blocks, one lane each."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.next1 = np.zeros(lanes * SLOTS, np.uint32)  # id + 1; 0: none yet
        self.next2 = np.zeros(lanes * SLOTS, np.uint32)
        self.trust1 = np.full(lanes, 16_384, np.int64)  # of 65,536
        self.trust2 = np.full(lanes, 32_768, np.int64)
        self.classes = Frequencies(lanes)
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)

    def predict(self, n: int) -> None:
        """Predictions and weights of the first n lanes."""
        base = self.lane[:n] * SLOTS
        self.slot1 = base + ((self.last[:n] * 40_503 >> 4) & (SLOTS - 1))
        self.slot2 = base + ((self.context[:n] * 2_654_435_761 >> 13) & (SLOTS - 1))
        self.guess1, self.guess2 = self.next1[self.slot1], self.next2[self.slot2]
        self.weight2 = np.where(self.guess2 > 0, self.trust2[:n], 0)
        self.weight1 = np.where((self.guess1 > 0) & (self.guess1 != self.guess2), (65_536 - self.weight2) * self.trust1[:n] >> 16, 0)

    def learn(self, ids: np.ndarray, kinds: np.ndarray) -> None:
        """Adapt the lanes that coded these ids."""
        n, seen = len(ids), (ids + 1).astype(np.uint32)
        for trust, weight, guess in ((self.trust1, self.weight1, self.guess1), (self.trust2, self.weight2, self.guess2)):
            trust[:n] += np.where(weight > 0, (np.where(guess == seen, 63_000, 500) - trust[:n]) >> 5, 0)
        self.next1[self.slot1] = seen
        self.next2[self.slot2] = seen
        self.classes.add(kinds)
        self.context[:n] = (self.last[:n] << 17) | ids
        self.last[:n] = ids


class Span:
    """The range coder's interval per lane: ``low`` and ``size``, with room for 64 bits."""

    def __init__(self, lanes: int):
        self.low, self.size = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)

    def shift(self, n: int) -> np.ndarray:
        """Lanes whose interval got small: they move on by 32 bits, cut so that no carry can follow."""
        small = np.flatnonzero(self.size[:n] <= LOW_HALF)
        rest = self.low[small] & LOW_HALF
        self.low[small] = rest << HALF
        self.size[small] = np.minimum(self.size[small], LOW_HALF + _U(1) - rest) << HALF
        return small


def _lanes(lengths: np.ndarray) -> Iterator[int]:
    """Per step, how many of the lanes (longest first) still have an id."""
    return iter(np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist())


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """The coded words of each block of at least one id."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order])
    ids = np.zeros((lengths.max(initial=0), len(blocks)), np.int64)
    for lane, i in enumerate(order):
        ids[: lengths[lane], lane] = blocks[i]
    words = np.zeros((2 * len(ids) + 1, len(blocks)), np.uint32)
    used = np.zeros(words.shape, bool)
    kinds, models, span = CLASS_OF[ids], Models(len(blocks)), Span(len(blocks))

    def shift(n: int, row: int) -> None:
        top = span.low[:n] >> HALF
        small = span.shift(n)
        words[row, small] = top[small]
        used[row, small] = True

    for step, n in enumerate(_lanes(lengths)):
        now, low, size = ids[step, :n], span.low[:n], span.size[:n]
        models.predict(n)
        hit2 = models.guess2 == now + 1
        hit1 = ~hit2 & (models.guess1 == now + 1)
        both = models.weight2 + models.weight1
        unit = size >> _U(16)
        low += np.where(hit2, 0, np.where(hit1, models.weight2, both)).astype(_U) * unit
        size[:] = np.where(hit2, models.weight2, np.where(hit1, models.weight1, 65_536 - both)).astype(_U) * unit
        new = np.flatnonzero(~(hit1 | hit2))
        group = kinds[step, new]
        unit, (first, width) = size[new] // _U(models.classes.total), models.classes.interval(new, group)
        low[new] += first * unit
        size[new] = width * unit
        shift(n, 2 * step)
        size[new] >>= CLASS_BITS[group]
        low[new] += (now[new] - CLASS_FIRST[group]).astype(_U) * size[new]
        shift(n, 2 * step + 1)
        models.learn(now, kinds[step, :n])
    coded: list[bytes] = [b""] * len(blocks)
    for lane, i in enumerate(order):
        final = (int(span.low[lane]) + 0xFFFFFFFF) >> 32  # zeros after this word stay inside the interval
        coded[i] = np.append(words[used[:, lane], lane], np.uint32(final)).astype("<u4").tobytes()
    return coded


def decode_blocks(coded: Sequence[bytes], lengths: Sequence[int]) -> list[np.ndarray]:
    """The ids of each block, given how many it has."""
    order = sorted(range(len(coded)), key=lambda i: -lengths[i])
    sizes = np.array([lengths[i] for i in order])
    words = np.frombuffer(b"".join(coded[i] + bytes(16) for i in order), "<u4").astype(_U)
    at = np.cumsum([0, *(len(coded[i]) // 4 + 4 for i in order)])[:-1]
    ids = np.zeros((sizes.max(initial=0), len(coded)), np.int64)
    models, span = Models(len(coded)), Span(len(coded))
    code = (words[at] << HALF) | words[at + 1] if len(coded) else np.zeros(0, _U)
    at += 2

    def shift(n: int) -> None:
        small = span.shift(n)
        code[small] = (code[small] << HALF) | words[at[small]]
        at[small] += 1

    for step, n in enumerate(_lanes(sizes)):
        low, size = span.low[:n], span.size[:n]
        models.predict(n)
        both = models.weight2 + models.weight1
        unit = size >> _U(16)
        value = np.minimum((code[:n] - low) // unit, _U(65_535)).astype(np.int64)
        hit2 = value < models.weight2
        hit1 = ~hit2 & (value < both)
        low += np.where(hit2, 0, np.where(hit1, models.weight2, both)).astype(_U) * unit
        size[:] = np.where(hit2, models.weight2, np.where(hit1, models.weight1, 65_536 - both)).astype(_U) * unit
        now = np.where(hit2, models.guess2, models.guess1).astype(np.int64) - 1
        new = np.flatnonzero(~(hit1 | hit2))
        unit = size[new] // _U(models.classes.total)
        value = np.minimum((code[new] - low[new]) // unit, _U(models.classes.total - 1)).astype(np.int32)
        group = models.classes.find(new, value)
        first, width = models.classes.interval(new, group)
        low[new] += first * unit
        size[new] = width * unit
        shift(n)
        size[new] >>= CLASS_BITS[group]
        offset = np.minimum((code[new] - low[new]) // size[new], (_U(1) << CLASS_BITS[group]) - _U(1))
        low[new] += offset * size[new]
        now[new] = CLASS_FIRST[group] + offset.astype(np.int64)
        shift(n)
        ids[step, :n] = now
        models.learn(now, CLASS_OF[now])
    found: list[np.ndarray] = [np.zeros(0, "<u4")] * len(coded)
    for lane, i in enumerate(order):
        found[i] = ids[: sizes[lane], lane].astype("<u4")
    return found


def _rows(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Runs of whole documents with about ``ROW_IDS`` ids each."""
    start, total = 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= ROW_IDS or end == len(sizes):
            yield start, end
            start, total = end, 0


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Write all documents' ids, each followed by ``end_id``, to a new folder in ascending ``key`` order.

    A null or empty text is ``end_id`` alone; a null key comes first.  Equal
    keys keep all their rows, in the order of their texts.
    """
    kind = docs.select(key).dtypes[0][1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, before, row = TaskContext.get().partitionId(), 0, 0
        for batch, texts in text_slices(batches):
            documents = [ids + end for ids in tokenizer.encode(texts)]
            sizes = [len(ids) // 4 for ids in documents]
            runs = list(_rows(sizes))
            ids = [np.frombuffer(b"".join(documents[a:b]), "<u4") for a, b in runs]
            blocks = [run[i : i + BLOCK_IDS] for run in ids for i in range(0, len(run), BLOCK_IDS)]
            coded = [c for i in range(0, len(blocks), LANES) for c in encode_blocks(blocks[i : i + LANES])]
            made = iter(zip(coded, (zlib.crc32(b.tobytes()) for b in blocks), strict=True))
            for (a, b), run in zip(runs, ids, strict=True):
                own = [next(made) for _ in range(0, len(run), BLOCK_IDS)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([row], pa.int64()),
                        pa.array([before], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(0).slice(a, b - a)),
                        pa.array([sizes[a:b]], pa.list_(pa.int64())),
                        pa.array([[c for c, _ in own]], pa.list_(pa.binary())),
                        pa.array([[c for _, c in own]], pa.list_(pa.int64())),
                    ],
                    names=["part", "at", "before", "keys", "sizes", "blocks", "checksums"],
                )
                before, row = before + len(run), row + 1

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    schema = f"part int, at long, before long, keys array<{kind}>, sizes array<long>, blocks array<binary>, checksums array<long>"
    rows.mapInArrow(encode, schema).write.parquet(path)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and ``ids`` are little-endian unsigned 32-bit integers.  A block
    whose ids don't match its checksum stops the read.
    """
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, LANES * BLOCK_IDS // ROW_IDS):
                batch = whole.slice(at, LANES * BLOCK_IDS // ROW_IDS)
                first, sizes, blocks, checksums = (batch.column(i).to_pylist() for i in (0, 2, 3, 4))
                lengths = [min(BLOCK_IDS, sum(s) - i * BLOCK_IDS) for s, b in zip(sizes, blocks, strict=True) for i in range(len(b))]
                coded = [c for b in blocks for c in b]
                decoded = [ids for i in range(0, len(coded), LANES) for ids in decode_blocks(coded[i : i + LANES], lengths[i : i + LANES])]
                for ids, checksum in zip(decoded, (c for row in checksums for c in row), strict=True):
                    if zlib.crc32(ids.tobytes()) != checksum:
                        raise ValueError("a token block doesn't match its checksum")
                data, n = np.concatenate(decoded).tobytes(), np.array([n for row in sizes for n in row], np.int64)
                ends = np.cumsum(n)
                shifts = np.repeat(np.array(first) - np.cumsum([0, *(sum(s) for s in sizes[:-1])]), [len(s) for s in sizes])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).flatten(),
                        pa.array(ends - n + shifts),
                        pa.array(n),
                        pa.array([data[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist(), strict=True)], pa.binary()),
                    ],
                    names=[key, "start", "n_tokens", "ids"],
                )

    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum(total).alias("total")).select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    rows = files.join(F.broadcast(parts), "part").select((F.col("before") + F.col("earlier")).alias("first"), "keys", "sizes", "blocks", "checksums")
    return rows.mapInArrow(decode, f"`{key}` {kind}, start long, n_tokens long, ids binary")
