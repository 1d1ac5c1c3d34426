"""Sharding by vector bin packing.

Equal texts form a group, and each group goes whole to one shard.  A group has
three sizes - bytes, tokens and rows.  Groups are placed from the largest on,
each where the dot product of its sizes with the shard's residual capacity is
highest, so the three totals stay balanced jointly.

Placing is sequential, so its input has to stay small however large the corpus
is: groups above a fixed share of the corpus are placed one by one, and all
others first fall into a fixed number of bundles by the hash of their text.  A
group too large for any shard is cut into bundles by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.staging import staged

SIZES = ("bytes", "tokens", "rows")
#: How much each size counts in the dot product: bytes have to come out even, the others as far as that allows.
WEIGHTS = (32, 1, 1)
#: Bundles of small groups, and the share of the corpus from which a group is placed alone.
BUNDLES = 8_192
LARGE_SHARE = 1 / BUNDLES
#: Pieces of a group that is larger than a shard.
CUTS = 1_024
#: Rows numbered together within a shard.
SLOT_ROWS = 100_000


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, by vector bin packing of its (scaled) sizes.

    A shard's capacity is an equal share of the total.  An item goes where its
    dot product with the residual capacity, weighted by ``WEIGHTS``, is highest;
    what a shard holds too much of counts as negative.  Ties: the lowest shard.
    """
    total = np.maximum(sizes.sum(axis=0), 1)
    scaled = sizes / total
    residual = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.empty(len(sizes), np.int64)
    for item in np.argsort(-scaled.max(axis=1), kind="stable"):
        chosen[item] = best = int(np.argmax(residual @ (scaled[item] * WEIGHTS)))
        residual[best] -= scaled[item]
    return chosen


def shard(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one (null text: one), ``tokens``
    its words.  ``slot`` counts from 0 within the shard without gaps, in an
    order that depends on keys and texts only.  Null and empty texts are one
    group; repeated rows each get a slot.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = staged(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + 1).cast("long").alias("bytes"),
            F.regexp_count(content, F.lit(r"\S+")).cast("long").alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("group"),
        ),
        "shards",
    )
    sums = [F.sum(c).cast("double").alias(c) for c in SIZES]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(c) / max(total[c] or 0, 1) for c in SIZES])
    # At most 3 / LARGE_SHARE groups can be this large.
    large = {r.group: r.share > 1 / shards for r in rows.groupBy("group").agg(*sums).select("group", share.alias("share")).where(F.col("share") > LARGE_SHARE).collect()}
    found = spark.createDataFrame([*large.items()], "group long, oversize boolean")
    cut = F.when(F.col("oversize"), F.pmod(F.xxhash64("key"), F.lit(CUTS))).otherwise(0)
    alone = F.col("oversize").isNotNull()
    items = rows.join(F.broadcast(found), "group", "left").select(
        "key", *SIZES, "text_crc32", "group",
        F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES))).alias("item"),
        F.when(alone, cut).otherwise(-1).alias("cut"),
    )
    counted = items.groupBy("item", "cut").agg(*sums).orderBy("item", "cut").collect()
    chosen = place(np.array([[r[c] for c in SIZES] for r in counted], float).reshape(-1, len(SIZES)), shards)
    placed = spark.createDataFrame([(r["item"], r["cut"], int(s)) for r, s in zip(counted, chosen, strict=True)], "item long, cut long, shard int")
    return slots(items.join(F.broadcast(placed), ["item", "cut"]), int(total["rows"] or 0)).select(
        F.col("key").alias(key), F.col("bytes").alias("size"), "tokens", "text_crc32", "shard", "slot"
    )


def slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with their gapless position within their shard.

    Rows are numbered in runs, by the hash of their key, and each run starts
    where the one before ends; no task sees a whole shard.
    """
    runs = max(1, n_rows // SLOT_ROWS)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("key", "group"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy("key", "group")
    return rows.withColumn("slot", F.row_number().over(within)).join(starts, ["shard", "run"]).withColumn("slot", F.col("slot") - 1 + F.col("first"))
