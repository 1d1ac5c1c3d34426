"""Packing along a space-filling curve.

Documents become sequences of a fixed length for training.  Each document's
hashed token counts are projected to a few dimensions, the point's place on a
Hilbert curve becomes the sort key, and neighbours on the curve are packed one
after the other: a sequence holds documents that resemble each other.
Documents are cut wherever a sequence is full, so only the last one is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.order import in_order, running_total
from fleetlake.llm.token_ids import text_slices, word_tokenizer
from fleetlake.sources.staging import staged

DIMENSIONS, BITS = 4, 15
#: Buckets of the hashed token counts, and the seed of their projection.
BUCKETS, SEED = 1_024, 20_240_229


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates under ``2**bits``."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(upper, low, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key


def projection(vocabulary: int) -> np.ndarray:
    """What one occurrence of each token id adds to the document's point."""
    bucket = (np.arange(vocabulary, dtype=np.uint64) * np.uint64(2_654_435_761) % np.uint64(1 << 32)) >> np.uint64(22)
    return np.random.default_rng(SEED).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)[bucket]


def curve_keys(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document's mean token direction; documents hold one id at least."""
    starts = np.cumsum([0, *(len(d) for d in documents[:-1])])
    sums = np.add.reduceat(directions[np.concatenate(documents)], starts, axis=0)
    means = sums / np.array([len(d) for d in documents])[:, None]
    side = 1 << BITS
    return hilbert_key(np.clip((np.tanh(means) + 1) / 2 * side, 0, side - 1), BITS)


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 2_048, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``padded_length``.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  ``ids`` are little-endian unsigned 32-bit integers.
    Sequences are full but for the last, which is padded to the next power of
    two.  Equal texts lie side by side, by key; repeated rows are packed each.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        directions = projection(max(len(tokenizer.starts_word), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        narrow = "<u2" if len(directions) <= 1 << 16 else "<u4"  # ids travel as short as the vocabulary allows
        for batch, texts in text_slices(batches):
            documents = [np.frombuffer(ids + end, "<u4") for ids in tokenizer.encode(texts)]
            coded = [ids.astype(narrow).tobytes() for ids in documents]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(curve_keys(documents, directions)), pa.array([len(d) for d in documents], pa.int64()), pa.array(coded, pa.binary())],
                names=["row", "key", "curve", "n", "ids"],
            )

    kind = docs.select(key).dtypes[0][1]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    coded = staged(rows.mapInArrow(tokenize, f"row long, key {kind}, curve long, n long, ids binary"), "packing")
    ordered = in_order(coded.select("curve", "key", "row", "n"), ["curve", "key", "row"], "packing-order")
    total = ordered.agg(F.sum("n")).first()[0] or 0
    last = total // length
    padded = 1 << max(total % length - 1, 0).bit_length()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for row, (before, n, ids) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                ids, at = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes(), 0
                while at < n:
                    sequence, offset = divmod(before + at, length)
                    size = min(n - at, length - offset)
                    pieces.append((row, at, size, ids[4 * at : 4 * (at + size)], n, sequence, offset, padded if sequence == last else length))
                    at += size
            row, start, size, ids, *rest = zip(*pieces, strict=True) if pieces else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())]
                + [pa.array(c, pa.int64()) for c in rest],
                names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"],
            )

    placed = coded.select("row", "key", "ids").join(running_total(ordered, "n", "before").select("row", "before", "n"), "row")
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long"
    return placed.select("key", "before", "n", "ids").mapInArrow(cut, schema)
