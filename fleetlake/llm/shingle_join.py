"""Jaccard join of documents on word shingles, with signature trees.

Two documents link when their sets of distinct word n-grams overlap by a given
share; documents connected by links form a component.

1. **Sets.** Documents with equal sets are one set from here on, so copies are
   never compared.
2. **Routing.** If two sets overlap enough, each must hold one of the other's
   shingles among its own first few in any fixed order.  Sets that share such a
   shingle are routed to the smallest of them, the group's leader.  The rarer
   a shingle, the earlier it comes in the order, so a passage that many
   documents share rarely routes them.
3. **Signature trees.** In each group the sets are the leaves of a tree whose
   nodes hold OR-combined shingle bitmaps and size ranges.  The tree is joined
   with itself from the root down; a pair of nodes is left out when the most
   that any two of its sets can overlap is too little.
4. **Check.** Only sets with a possible partner are fetched in full, and the
   same traversal then compares the shingles of every pair that is left.  A
   pair that meets in several groups is compared in the first of them, so each
   link is counted once.

Large groups are dealt out by pairs of blocks, so no task holds more than two
blocks, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.shingles import shingle_sets
from fleetlake.llm.token_ids import text_slices
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged

#: Bits of a bitmap per shingle, and of the smallest bitmap.
BITS_PER_SHINGLE, LEAST_BITS = 4, 1_024
#: Bytes of bitmaps compared at a time.
COMPARED_BYTES = 8_000_000
#: Sets of a leaf, children of a node.
LEAF, FANOUT = 16, 4
#: Sets of a block of a large group.
BLOCK = 2_048
#: Shingle counts are kept in this many buckets, and added up in so many parts.
BUCKETS, COUNT_PARTS = 1 << 22, 16

#: Characters shingled at once; each takes some fifty bytes meanwhile.
SLICE_CHARS = 400_000

_U = np.uint64


def frequency(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """For each bucket of shingle hashes a number that grows with how often its shingles occur.

    Shingles share buckets by chance, but those of a repeated passage still
    stand out among a text's own.  The numbers only decide the order in which
    shingles route, never whether a link is found, and their size is fixed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.uint32)
        for _, texts in text_slices(batches, SLICE_CHARS):
            np.add.at(counts, bucket(np.concatenate(shingle_sets(texts, words))), 1)
        if counts.any():
            parts = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(counts, COUNT_PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS // COUNT_PARTS)
        for packed in table["counts"]:
            total += np.frombuffer(pa.decompress(packed.as_buffer(), 4 * len(total), "zstd"), np.uint32)
        # Positive half-precision numbers are in the same order as their bits.
        share = np.minimum(total / total.mean(), np.finfo(np.float16).max).astype(np.float16) if total.any() else total.astype(np.float16)
        return pa.table({"part": table["part"][:1], "frequency": pa.array([share.tobytes()], pa.binary())})

    counted = docs.select(text).mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, frequency binary")
    found = np.zeros((COUNT_PARTS, BUCKETS // COUNT_PARTS), np.uint16)
    for row in counted.collect():
        found[row.part] = np.frombuffer(row.frequency, np.uint16)
    return found.ravel()


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _U(65 - BUCKETS.bit_length())).astype(np.int64)


def describe(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """``key``, ``n``, ``set`` (a hash of the whole set), ``bits``, ``first`` (the shingles that route it) and ``row``, a number of its own."""
    often = frequency(docs, text, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, SLICE_CHARS):
            found, ids, bits, first = shingle_sets(texts, words), [], [], []
            for s in found:
                ids.append(int.from_bytes(_digest(s), "little", signed=True) if len(s) else None)
                bits.append(bitmap(s))
                order = np.argsort(often[bucket(s)], kind="stable")
                first.append(s[order[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64))
            ends = np.cumsum([0, *(len(f) for f in first)])
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(bits, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(first))),
                ],
                names=["key", "n", "set", "bits", "first"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = rows.mapInArrow(sign, f"key {rows.dtypes[0][1]}, n long, set long, bits binary, first array<long>")
    return staged(signed.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def _digest(shingles: np.ndarray) -> bytes:
    import xxhash

    return xxhash.xxh3_64_digest(shingles.tobytes())


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, by the low bits of its hash; a power of two of them, as the set's size asks."""
    width = max(LEAST_BITS, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & _U(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


class SignatureTree:
    """Sets in order of size, under nodes with OR-combined bitmaps and size ranges.

    Narrow bitmaps are repeated up to the width of the widest: a shingle in
    both sets still has its bit in both, as often as the wider of the two is
    repeated.
    """

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes], percent: int):
        width = max(map(len, bitmaps))
        bits = np.frombuffer(b"".join(b * (width // len(b)) for b in bitmaps), _U).reshape(len(bitmaps), -1)
        self.sizes, self.percent = sizes, percent
        own = np.array([int.from_bytes(b, "little").bit_count() for b in bitmaps])
        spare = sizes - own  # shingles that share a bit with another
        self.sets = bits, sizes, sizes, spare, np.array([width // len(b) for b in bitmaps])
        self.levels = [self._summary(LEAF, *self.sets)]
        while len(self.levels[-1][1]) > 1:
            self.levels.append(self._summary(FANOUT, *self.levels[-1]))

    @staticmethod
    def _summary(children: int, bits, low, high, spare, repeats) -> tuple[np.ndarray, ...]:
        starts = np.arange(0, len(low), children)
        return (
            np.bitwise_or.reduceat(bits, starts, axis=0),
            np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts),
            np.maximum.reduceat(spare, starts),
            np.minimum.reduceat(repeats, starts),
        )

    def _possible_pairs(self, nodes: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of nodes that can hold sets with enough overlap, judged by sizes and then by bitmaps."""
        bits, low, high, spare, repeats = nodes
        near = 100 * np.minimum(high[a], high[b]) >= self.percent * np.maximum(low[a], low[b])
        a, b = a[near], b[near]
        step = max(1, COMPARED_BYTES // (8 * bits.shape[1]))
        most = [np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), step)]
        most = np.concatenate([np.zeros(0, np.int64), *most]) // np.minimum(repeats[a], repeats[b]) + np.minimum(spare[a], spare[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        keep = (100 + self.percent) * most >= self.percent * (low[a] + low[b])
        return a[keep], b[keep]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Possible partners, leaf pair by leaf pair, from a traversal of the tree against itself."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            nodes = self.levels[level]
            a, b = self._possible_pairs(nodes, a, b)
            if level:
                below = len(self.levels[level - 1][1])
                child = np.arange(FANOUT)
                a, b = np.broadcast_arrays((a[:, None] * FANOUT + child)[:, :, None], (b[:, None] * FANOUT + child)[:, None, :])
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        leaf = np.arange(LEAF)
        for at in range(0, len(a), 256):
            p, q = a[at : at + 256], b[at : at + 256]
            i, j = np.broadcast_arrays((p[:, None] * LEAF + leaf)[:, :, None], (q[:, None] * LEAF + leaf)[:, None, :])
            inside = (i < j) & (j < len(self.sizes))
            yield self._possible_pairs(self.sets, i[inside], j[inside])


def partnered(tree: SignatureTree) -> np.ndarray:
    """Sets with a possible partner."""
    found = np.zeros(len(tree.sizes), bool)
    for i, j in tree.pairs():
        found[i] = found[j] = True
    return found


def common(sets: list[np.ndarray], own: int, others: np.ndarray) -> np.ndarray:
    """How many members the sorted set ``own`` shares with each of the ``others``."""
    mine, counts = sets[own], np.zeros(len(others), np.int64)
    if not len(mine):
        return counts
    step = max(1, COMPARED_BYTES // (8 * len(mine)))
    for at in range(0, len(others), step):
        theirs = [sets[o] for o in others[at : at + step]]
        every, ends = np.concatenate(theirs), np.cumsum([0, *map(len, theirs)])
        hits = np.cumsum(mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every)
        counts[at : at + step] = np.diff(np.concatenate([[0], hits])[ends])
    return counts


def connect(
    tree: SignatureTree, shingles: list[np.ndarray], copies: np.ndarray, earlier: list[np.ndarray], blocks: np.ndarray | None
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all linked sets, and how many documents each set links to.

    Every possible pair is compared, except those that meet elsewhere too: in
    one of the ``earlier`` groups of both sets, or, where two ``blocks`` meet,
    within their own block.
    """
    sizes = np.array([len(s) for s in shingles])
    group, links, linked = np.arange(len(shingles)), [], np.zeros(len(shingles), np.int64)
    for i, j in tree.pairs():
        if blocks is not None:
            apart = blocks[i] != blocks[j]
            i, j = i[apart], j[apart]
        order = np.argsort(i, kind="stable")
        i, j = i[order], j[order]
        bounds = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            own, others = i[start], j[start:end]
            others = others[common(earlier, own, others) == 0]
            others = others[(100 + tree.percent) * common(shingles, own, others) >= tree.percent * (sizes[others] + sizes[own])]
            linked[own] += copies[others].sum()
            linked[others] += copies[own]
            for o in others[group[others] != group[own]]:
                if group[o] != group[own]:
                    links.append((int(own), int(o)))
                    group[group == group[o]] = group[own]
    return links, linked


def first_meetings(possible: DataFrame, wanted: DataFrame) -> DataFrame:
    """``possible`` without the groups whose sets all meet in one earlier group, where their pairs are compared.

    Near copies share many shingles and so meet in many groups.
    """
    homes = possible.select("leader", "set").join(wanted.select("set", F.col("leaders")[0].alias("home")), "set")
    spare = homes.groupBy("leader").agg(F.min("home").alias("home"), F.max("home").alias("last")).where("home = last and home != leader")
    return possible.join(spare.select("leader"), "leader", "left_anti")


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``links`` of every row.

    Documents link when their shingle sets' Jaccard similarity is at least
    ``percent`` hundredths; ``component_id`` is the smallest key that links
    lead to, ``links`` the number of other rows linked directly.  A document without words is linked with nothing.  Repeated rows
    have equal sets and are linked; ``key`` should not be null.
    """
    described = describe(docs, key, text, words, percent)
    # Bitmaps and shingles stay where they are: only sets with copies are looked up, to keep one row of each.
    some = described.where("set is not null")
    several = some.groupBy("set").agg(F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "row")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    sets = some.join(broadcast_if_small(staged(several, "copied-sets")), "set", "left").where("kept is null or row = kept.row")
    sets = staged(sets.select("set", "key", "n", "bits", "first", F.coalesce("copies", F.lit(1)).cast("long").alias("copies")), "distinct-sets")
    # Dealt out by shingle once: the sets of a shingle find their leader among themselves.
    sharing = Window.partitionBy("shingle")
    routed = sets.select(F.explode("first").alias("shingle"), "set")
    routed = routed.select("set", F.min("set").over(sharing).alias("leader"), F.max("set").over(sharing).alias("last"))
    members = routed.where("leader != last").select("leader", "set").distinct()
    # A set without another of like size has no partner in its group; the sizes alone tell, so no task sorts a group.
    sized = members.join(sets.select("set", "n"), "set")
    by_size = Window.partitionBy("leader").orderBy("n")
    smaller, larger = 100 * F.lag("n").over(by_size) >= percent * F.col("n"), percent * F.lead("n").over(by_size) <= 100 * F.col("n")
    near = (F.col("count") > 1) | F.coalesce(smaller, F.lit(False)) | F.coalesce(larger, F.lit(False))
    sizes = sized.groupBy("leader", "n").count().withColumn("near", near).where("near").select("leader", "n")
    members = staged(sized.join(sizes, ["leader", "n"]).select("leader", "set"), "set-groups")

    # Blocks i and j of a group meet in part (i, j); a group of one block has the part (0, 0) alone.
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = (
        members.join(blocks, "leader")
        .withColumn("own", own)
        .select("leader", "set", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("leader", "set", "own", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("part"))
        .withColumn("part", F.concat_ws("-", "part.i", "part.j"))
    )

    def prune(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("set", "ascending")])
        tree = SignatureTree(table["n"].to_numpy(), table["bits"].to_pylist(), percent)
        return table.select(["leader", "part", "own", "set"]).filter(pa.array(partnered(tree)))

    groups = dealt.join(sets.select("set", "n", "bits"), "set").groupBy("leader", "part")
    possible = staged(groups.applyInArrow(prune, "leader long, part string, own int, set long"), "possible-links")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, SLICE_CHARS):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())], names=["set", "shingles"]
            )

    leaders = possible.groupBy("set").agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    wanted = staged(leaders.join(sets.select("set", "key", "copies"), "set"), "compared-sets")
    fetched = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(wanted.select("set", "key")), "key")
    full = fetched.select("set", "text").mapInArrow(fetch, "set long, shingles binary").dropDuplicates(["set"])

    def check(table: pa.Table) -> pa.Table:
        names = table["set"].to_numpy()
        shingles = [np.frombuffer(s, _U) for s in table["shingles"].to_pylist()]
        order = sorted(range(len(names)), key=lambda i: (len(shingles[i]), names[i]))
        names, shingles = names[order], [shingles[i] for i in order]
        copies, own = table["copies"].to_numpy()[order], table["own"].to_numpy()[order]
        lists = table["earlier"].to_pylist()
        earlier = [np.array(lists[i], np.int64) for i in order]
        first, second = table["part"][0].as_py().split("-")
        tree = SignatureTree(np.array([len(s) for s in shingles]), [bitmap(s) for s in shingles], percent)
        links, linked = connect(tree, shingles, copies, earlier, None if first == second else own)
        some = np.flatnonzero(linked)
        return pa.table({
            "a": pa.array([*(names[a] for a, _ in links), *names[some]], pa.int64()),
            "b": pa.array([*(names[b] for _, b in links), *[None] * len(some)], pa.int64()),
            "linked": pa.array([*[None] * len(links), *linked[some]], pa.int64()),
        })

    compared = first_meetings(possible, wanted).join(wanted.select("set", "copies", "leaders"), "set")
    compared = compared.withColumn("earlier", F.filter("leaders", lambda other: other < F.col("leader"))).drop("leaders").join(full, "set")
    links = staged(compared.groupBy("leader", "part").applyInArrow(check, "a long, b long, linked long"), "links")
    # What is known of sets that are linked or have copies.
    found = components(links.where("b is not null").select("a", "b")).select(F.col("vertex").alias("set"), "component", F.lit(0).cast("long").alias("links"))
    nothing = F.lit(None).cast("long").alias("component")
    found = found.union(links.where("b is null").select("a", nothing, "linked")).union(sets.where("copies > 1").select("set", nothing, F.col("copies") - 1))
    found = found.groupBy("set").agg(F.max("component").alias("component"), F.sum("links").alias("links"))
    # The smallest key of a component follows from those of its sets; documents then find it by their set.
    grouped = found.join(sets.select("set", "key"), "set").withColumn("component", F.coalesce("component", "set"))
    least = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    known = grouped.select("set", "component", "links").join(least, "component").select("set", "component_id", "links")
    known = broadcast_if_small(staged(known, "components"))
    return described.select("key", "n", "set").join(known, "set", "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )
