"""Exact top-k search by inner product, with M-trees.

An M-tree keeps vectors in pages.  An entry of a page stores its distance to
the page's pivot, and an inner entry also the radius that covers everything
below.  A best-first search opens pages by the least distance that anything
below can have, and the stored distances rule out most entries before their own
distance is computed.  Vectors get one more component, so that all of a tree
have the same length; the largest inner product then belongs to the smallest
distance, and the triangle inequality applies.

Spark deals each vector to the nearest of a bounded number of pivots, the top
level of the forest, and cells that are too large for one tree to several.
Queries travel to the trees: first to those of their own cell, then to the
cells that can still hold a better vector.  Trees are of bounded size, and the
queries pass by in batches.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged

#: Bytes of a tree's vectors, entries of a page, cells at most.
TREE, PAGE, CELLS = 8 << 20, 1024, 512
#: Rounding can change a distance by less than this share of the vectors' length.
BLUR = 3e-7
#: Larger components have squares that no double holds.
LARGEST = 1e150
INT64 = np.iinfo(np.int64)


class Page(NamedTuple):
    """Entries around one pivot: points of a leaf, or the pivots of further pages."""

    points: np.ndarray  # a row per entry
    norms: np.ndarray  # their squared lengths
    to_pivot: np.ndarray  # distances
    radius: np.ndarray  # 0 in a leaf
    below: np.ndarray  # row numbers in a leaf, else pages
    leaf: bool


class MTree:
    def __init__(self, points: np.ndarray):
        self.pages: list[Page] = []
        self.root = self._build(points, np.arange(len(points)), points[0], np.random.default_rng(len(points)))

    def _build(self, points: np.ndarray, rows: np.ndarray, pivot: np.ndarray, rng: np.random.Generator) -> int:
        own = points[rows]
        if len(rows) <= PAGE:
            page = Page(own, (own**2).sum(axis=1), np.linalg.norm(own - pivot, axis=1), np.zeros(len(rows)), rows, True)
        else:
            pivots = own[rng.choice(len(rows), min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)]
            distance = np.sqrt(np.maximum((own**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * own @ pivots.T, 0))
            nearest = distance.argmin(axis=1)
            if len(np.unique(nearest)) == 1:  # equal points: any split is as good
                nearest = np.arange(len(rows)) % len(pivots)
            kept = np.unique(nearest)
            radius = np.array([np.linalg.norm(own[nearest == k] - pivots[k], axis=1).max() for k in kept])
            below = np.array([self._build(points, rows[nearest == k], pivots[k], rng) for k in kept])
            page = Page(pivots[kept], (pivots[kept] ** 2).sum(axis=1), np.linalg.norm(pivots[kept] - pivot, axis=1), radius, below, False)
        self.pages.append(page)
        return len(self.pages) - 1

    def search(self, query: np.ndarray, k: int, limit: float, blur: float) -> np.ndarray:
        """Rows that hold the ``k`` nearest points within ``limit``, and all others as near as the last of them, give or take ``blur``."""
        best = np.zeros(0)  # the least distances so far, up to k
        found = [(best, np.zeros(0, dtype=int))]
        limit, length = limit + blur, float(query @ query)
        queue: list[tuple[float, int, float | None]] = [(0.0, self.root, None)]
        while queue and queue[0][0] <= limit:
            _, number, to_pivot = heapq.heappop(queue)
            page = self.pages[number]
            # What the distances stored in the page rule out needs no distance of its own.
            near = slice(None) if to_pivot is None else np.flatnonzero(np.abs(to_pivot - page.to_pivot) - page.radius <= limit)
            if to_pivot is not None and 2 * len(near) > len(page.below):
                near = slice(None)  # cheaper than to pick out most of a page
            distance = np.sqrt(np.maximum(page.norms[near] + length - 2 * (page.points[near] @ query), 0))
            if page.leaf:
                hit = distance <= limit
                if hit.any():
                    found.append((distance[hit], page.below[near][hit]))
                    best = np.sort(np.append(best, distance[hit]))[:k]
                    if len(best) == k:
                        limit = min(limit, float(best[-1]) + blur)
                continue
            for d, radius, below in zip(distance.tolist(), page.radius[near].tolist(), page.below[near].tolist(), strict=True):
                if d - radius <= limit:
                    heapq.heappush(queue, (max(d - radius, 0.0), below, d))
        return np.concatenate([rows[distance <= limit] for distance, rows in found])


def products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the outermost one."""
    largest = np.abs(values).max(axis=1, initial=0) * np.abs(query).max(initial=0) * len(query)
    small = largest < 2**53  # every partial sum is exact
    scores = np.zeros(len(values), dtype=np.int64)
    scores[small] = values[small] @ query
    wide = [int(x) for x in query] if not small.all() else []
    for row in np.flatnonzero(~small):
        scores[row] = min(max(sum(int(x) * y for x, y in zip(values[row], wide, strict=True)), INT64.min), INT64.max)
    return scores


class SearchedTree:
    """The vectors of one tree, with the scores of their inner products."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        norms = (values**2).sum(axis=1)
        self.ids, self.values, self.longest = ids, values, norms.max()
        self.tree = MTree(np.column_stack([values, np.sqrt(self.longest - norms)]))

    def best(self, name: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``name``, if they score ``least`` or more."""
        lengths = float(query @ query) + self.longest
        limit = np.inf if least in (None, INT64.min) else np.sqrt(max(lengths - 2.0 * least, 0.0))
        near = self.tree.search(np.append(query, 0), k + 1, limit, BLUR * np.sqrt(lengths))
        near = near[self.ids[near] != name]
        scores = products(self.values[near], query)
        first = np.lexsort((self.ids[near], ~scores))[:k]  # ~ reverses the order without overflow
        return self.ids[near][first], scores[first]


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``.  Components
    count as whole numbers, ``floor(256 * x)``, so scores are exact; ties go to
    the smaller ``key``, which should be unique.  A score beyond 64 bits is
    given as the largest or smallest long.  A query's own row is no candidate.
    Rows whose vector is null or holds a null or non-finite component (or one
    beyond 1e150) take no part, and only vectors of one length are compared.
    """
    double = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.coalesce(F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)), F.lit(False))
    rows = vectors.where(fine & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.size(vector).alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks"), double.alias("v")
    )
    total = rows.agg(F.sum((F.col("size") + 1).cast("long") * 8)).first()[0] or 0
    cells = min(CELLS, -(-total // TREE) or 1)
    # Any vectors serve as pivots; these are a random choice that a repeated task makes again.
    chosen = [np.floor(256 * np.array(r.v, dtype=float)) for r in rows.orderBy(F.xxhash64("id"), "id").limit(cells).select("v").collect()]
    pivots = {size: np.array([p for p in chosen if len(p) == size]) for size in {len(p) for p in chosen}}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                values = np.floor(256 * matrix(part["v"], size))
                centres = pivots.get(size, np.zeros((1, size)))
                cell = ((centres**2).sum(axis=1) - 2 * values @ centres.T).argmin(axis=1)
                away = np.linalg.norm(values - centres[cell], axis=1)
                whole = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * size, values.ravel())
                columns = [part["id"], part["size"], part["asks"], whole, pa.array(cell, pa.int32()), pa.array(away)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "asks", "v", "cell", "away"])

    dealt = staged(rows.mapInArrow(deal, "id long, size int, asks boolean, v array<double>, cell int, away double"), "vectors")
    # One row per cell; vectors of a length without a pivot share one.
    trees = F.ceil(F.count("*") * (F.col("size") + 1) * 8 / TREE).cast("int")
    balls = staged(dealt.groupBy("size", "cell").agg(F.max("away").alias("radius"), trees.alias("trees")), "cells")
    known = [(r.size, r.cell, r.radius) for r in balls.collect()]
    n_trees = balls.agg(F.sum("trees")).first()[0] or 1

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every other cell that can hold a vector as good as its ``least`` score."""
        for batch in batches:
            sizes, own = batch["size"].to_numpy(), batch["cell"].to_numpy()
            least = batch["least"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
            for size in np.unique(sizes).tolist():
                here = np.flatnonzero(sizes == size)
                queries = matrix(batch["v"].take(pa.array(here)), size)
                lengths = np.linalg.norm(queries, axis=1)
                for cell, radius in [(c, r) for s, c, r in known if s == size]:
                    centre = pivots.get(size, np.zeros((1, size)))[cell]
                    margin = 1 + 1e-9 * lengths * (np.linalg.norm(centre) + radius)
                    goes = (queries @ centre + lengths * radius + margin >= least[here]) & (own[here] != cell)
                    sent = batch.take(pa.array(here[goes]))
                    yield sent.set_column(sent.schema.get_field_index("cell"), "cell", pa.array(np.full(len(sent), cell), pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come tree by tree, its vectors before its queries."""
        current, held, tree = None, [], None
        for batch in batches:
            order = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(int) for c in ("size", "cell", "tree", "asks")])
            starts = np.flatnonzero(np.r_[True, (order[1:] != order[:-1]).any(axis=1)]) if len(order) else []
            hits = []
            for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
                name, asks = tuple(order[start, :3]), order[start, 3]
                ids, values = batch["id"][start:end].to_numpy(), matrix(batch["v"][start:end], name[0])
                if name != current:
                    current, held, tree = name, [], None
                if not asks:
                    held.append((ids, values))
                    continue
                if held:
                    tree, held = SearchedTree(*[np.concatenate(part) for part in zip(*held, strict=True)]), []
                if tree is None:  # no vector was dealt to it
                    continue
                for query, wanted, least in zip(ids.tolist(), values, batch["least"][start:end].to_pylist(), strict=True):
                    found, scores = tree.best(query, wanted, k, least)
                    hits += zip([query] * len(found), found.tolist(), scores.tolist(), strict=True)
            columns = zip(*hits, strict=True) if hits else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    sizes = broadcast_if_small(balls.select("size", "cell", "trees"))
    none = F.lit(None).cast("long").alias("least")
    hashed = F.pmod(F.xxhash64("id"), F.col("trees")).cast("int").alias("tree")
    members = dealt.join(sizes, ["size", "cell"]).select("size", "cell", hashed, F.lit(False).alias("asks"), "id", "v", none)

    def visit(queries: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree")
        visitors = queries.join(sizes, ["size", "cell"]).select("size", "cell", every, F.lit(True).alias("asks"), "id", "v", "least")
        met = members.union(visitors).repartition(n_trees, "size", "cell", "tree").sortWithinPartitions("size", "cell", "tree", "asks")
        return met.mapInArrow(search, "query_id long, id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = dealt.where("asks").select("id", "size", "cell", "v")
    near = staged(ranked(visit(asking.withColumn("least", none))), "near-vectors")
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    waiting = asking.join(least, "id", "left").select("id", "size", "cell", "v", "least")
    far = visit(waiting.mapInArrow(reach, waiting.schema))
    return ranked(near.drop("rank").union(far)).select("query_id", "rank", F.col("id").alias(key), "score")
