"""Ranked lexical search: the documents that match each search item best.

Scores are integers, so a ranking never depends on how the work was divided.
They come from dense matrix products: a tile of documents holds the impact of
each term on each document, a tile of items the weight of each term they ask
for.  Both are whole numbers in double precision, and tiles are so narrow that
every partial sum stays below 2**53 and is therefore exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetlake.llm.token_ids import text_slices
from fleetlake.sources.staging import staged

#: Every byte of a UTF-8 text: lower-cased if a letter, kept if a digit or part of a non-ASCII sign, else a space.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
#: Characters of items searched for at once; more items take further passes over the documents.
ITEM_CHARS = 16_000_000
#: Items, documents and terms per tile.
ITEM_TILE, DOCUMENT_TILE, TERM_TILE = 256, 1_024, 4_096
#: No term's impact on a document reaches this.
MAX_IMPACT = 1_000_000
#: Groups in which tasks' own rankings are brought together first.
MERGE_GROUPS = 256

LENGTH_SHARE = 50  # percent of the length norm that follows the document's length


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and non-ASCII signs, A-Z in lower case."""
    return text.translate(TERM_BYTES).split() if text else []


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``key``, the document's number of terms ``n``, and the numbers and counts of its terms in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, found, times = [], [], []
            for value in texts:
                counts = Counter(terms(value))
                held = [word for word in counts if word in vocabulary]
                sizes.append(counts.total())
                found.append([vocabulary[word] for word in held])
                times.append([counts[word] for word in held])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                names=["key", "n", "terms", "times"],
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(count, "key long, n long, terms array<int>, times array<long>")


class ItemTile:
    """Some items' weights over the terms that they ask for, cut into exact products' width."""

    def __init__(self, first: int, asked: Sequence[Sequence[int]], weights: np.ndarray):
        self.first, self.size = first, len(asked)
        width = min(TERM_TILE, (2**53 - 1) // (MAX_IMPACT * max(int(weights.max(initial=1)), 1)))
        used = np.unique(np.concatenate([np.asarray(a, np.int64) for a in asked]))
        self.column = np.full(len(weights), -1)
        self.column[used] = np.arange(len(used))
        whole = np.zeros((len(used), len(asked)))
        for item, numbers in enumerate(asked):
            whole[self.column[numbers], item] = weights[numbers]
        self.parts = [whole[i : i + width] for i in range(0, len(used), width)]
        self.width = width

    def scores(self, documents: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Whole scores of a tile of documents (down) for the items (across)."""
        column = self.column[term]
        total = np.zeros((documents, self.size), np.int64)
        for i, weights in enumerate(self.parts):
            here = (column >= i * self.width) & (column < (i + 1) * self.width)
            impacts = np.zeros((documents, len(weights)))
            impacts[row[here], column[here] - i * self.width] = impact[here]
            total += (impacts @ weights).astype(np.int64)
        return total


class Best:
    """The ``k`` best documents of an item so far; equal scores go by ascending key, null last."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.score, self.key, self.absent = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, score: np.ndarray, key: np.ndarray, absent: np.ndarray) -> None:
        score, key, absent = np.append(self.score, score), np.append(self.key, key), np.append(self.absent, absent)
        order = np.lexsort((key, absent, -score))[: self.k]
        self.score, self.key, self.absent = score[order], key[order], absent[order]
        if len(order) == self.k:
            self.floor = int(self.score[-1])  # an equal score can still win by its key


def _rank_within_tasks(found: DataFrame, asked: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item (by its place in ``asked``)."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [ItemTile(i, asked[i : i + ITEM_TILE], weights) for i in range(0, len(asked), ITEM_TILE)]
        best = [Best(k) for _ in asked]
        for batch in batches:
            for start in range(0, len(batch), DOCUMENT_TILE):
                part = batch.slice(start, DOCUMENT_TILE)
                key, n, numbers, times = part.columns
                absent = np.array(key.is_null())
                keys = np.array(key.fill_null(0))
                row = np.repeat(np.arange(len(part)), np.array(pc.list_value_length(numbers)))
                # Whole-number length norms; Python's integers cannot overflow however long a text is.
                norm = np.array([20 * (100 - LENGTH_SHARE + LENGTH_SHARE * size * n_docs // n_terms) for size in n.to_pylist()])
                tf = np.array(times.flatten())
                impact = 1_000_000_000 * tf // (1_000 * tf + norm[row])
                for tile in tiles:
                    scores = tile.scores(len(part), row, np.array(numbers.flatten()), impact)
                    floors = np.array([b.floor for b in best[tile.first : tile.first + tile.size]])
                    reaches = scores >= floors
                    for item in np.flatnonzero(reaches.any(axis=0)):
                        rows = np.flatnonzero(reaches[:, item])
                        best[tile.first + item].add(scores[rows, item], keys[rows], absent[rows])
        for item, kept in enumerate(best):
            if len(kept.key):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(kept.key), item, np.int32)), pa.array(kept.key, mask=kept.absent), pa.array(kept.score)],
                    names=["item", "key", "score"],
                )

    return found.mapInArrow(rank, "item int, key long, score long")


def _search(docs: DataFrame, items: list[Row], k: int, key: str, text: str) -> DataFrame:
    """The ranking for a batch of items, each with its ``id`` and ``texts``; ``item`` is its place in the batch."""
    asked_words = [set().union(*map(terms, item.texts)) for item in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*asked_words)))}
    found = staged(_count_terms(docs, vocabulary, key, text), "lexical-search")
    n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for number, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term asked for
        holding[number] = count
    weights = np.array([math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    asked = [sorted(vocabulary[word] for word in words) for words in asked_words]
    mine = _rank_within_tasks(found.where(F.size("terms") > 0), asked, weights, n_docs, n_terms, k)
    order = (F.col("score").desc(), F.col("key").asc_nulls_last())
    for within in (["item", "group"], ["item"]):  # two steps, so that no task gets every task's ranking
        mine = mine.withColumn("group", F.spark_partition_id() % MERGE_GROUPS) if "group" in within else mine
        mine = mine.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= k)
    return mine.select("item", "rank", "key", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` documents that match each item best.

    Only documents with a score above 0 are ranked; equal scores go by
    ascending key, a null key last.  Null and empty texts match nothing.
    Repeated documents are ranked each; items that share an id (or have none)
    are one item that asks for the terms of all its texts.  ``key`` is a whole
    number.  Other columns are ignored.
    """
    spark, id_type = docs.sparkSession, items.schema[item]
    wanted = items.select(F.col(item).alias("id"), F.col(item_text).cast("binary").alias("text")).groupBy("id").agg(F.collect_set("text").alias("texts"))
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    batches = chars // ITEM_CHARS + 1
    ranked = None
    for batch in range(batches):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch).collect()  # about ITEM_CHARS of text
        names = spark.createDataFrame([(i, row.id) for i, row in enumerate(rows)], f"__place int, `{item}` {id_type.dataType.simpleString()}")
        found = _search(docs, rows, k, key, text)
        named = found.withColumnRenamed("item", "__place").join(F.broadcast(names), "__place").select(f"`{item}`", "rank", F.col("key").alias(key), "score")
        ranked = named if ranked is None else ranked.unionByName(named)
    return ranked
