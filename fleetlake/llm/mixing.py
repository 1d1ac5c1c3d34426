"""Temperature mixing of sources.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection:
the flattest mixture that still keeps a limit on repetition, or one of a given
entropy.  The weights are then realised in passes: each source's blocks come in
a new random order in every pass, until the source's token budget is used up.

The budget is the smallest that serves every document at least once, so
nothing is lost.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged

#: Blocks of each source: the steps in which a pass can end.
BLOCKS = 256
#: Exponents tried at a time, and how often the interval between two of them is searched again.
TRIED, ROUNDS = 16, 5


def token_count(text: Column) -> Column:
    """Words of the text, at least one, so that empty documents are served too."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def exponent(shares: DataFrame, max_passes: float | None, entropy: float | None) -> float:
    """The exponent for ``shares`` (column ``share``, one row per source).

    With ``entropy`` (in bits), the largest exponent whose mixture has at
    least that entropy; else the smallest that repeats no source more than
    ``max_passes`` times.  An entropy out of reach gives 0.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        share, sums = F.col("share"), []
        for i, x in enumerate(tried):
            weight = F.pow(share, F.lit(x))
            sums += [F.sum(weight).alias(f"z{i}"), F.sum(weight * F.log2(share)).alias(f"l{i}"), F.max(F.pow(share, F.lit(x - 1))).alias(f"r{i}")]
        found = shares.agg(*sums, F.max(share).alias("largest")).first()
        for i, x in enumerate(tried):
            # Both measures fall as the exponent grows.
            if entropy is None:
                above = found[f"r{i}"] * found["largest"] ** (1 - x) > max_passes
            else:
                above = math.log2(found[f"z{i}"]) - x * found[f"l{i}"] / found[f"z{i}"] >= entropy
            if above:
                low = x
            else:
                high = x
                break
    return low if entropy is not None else high



def mix(
    docs: DataFrame,
    max_passes: float = 2.0,
    entropy: float | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` as often as their source's weight asks, with ``mix_pass`` and ``mix_place``.

    ``mix_pass`` counts a document's repetitions from 0; in the order of
    ``mix_place`` (0 to 1) the sources stay mixed throughout.  Null is a source
    of its own.  Repeated rows are mixed as rows of their own; an empty table
    gives no rows.  Columns of these two names in ``docs`` are replaced.
    """
    docs = docs.drop("mix_pass", "mix_place")
    group = F.xxhash64(F.col(source).isNull(), F.col(source))
    block = F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(BLOCKS)).cast("int")
    blocks = staged(docs.groupBy(group.alias("__source"), block.alias("__block")).agg(F.sum(token_count(F.col(text))).alias("tokens")), "mixing")
    own = blocks.groupBy("__source").agg(F.sum("tokens").alias("total"))
    total = own.agg(F.sum("total")).first()[0]
    if total is None:
        return docs.select("*", F.lit(0).alias("mix_pass"), F.lit(0.0).alias("mix_place"))
    shares = own.withColumn("share", F.col("total") / F.lit(total))
    x = exponent(shares, max_passes, entropy)
    largest = shares.agg(F.max("share")).first()[0]
    # A source's weight over its share, relative to the largest source, which is served once.
    shares = shares.withColumn("passes", F.pow(F.lit(largest) / F.col("share"), F.lit(1 - x)))
    passes = blocks.join(shares, "__source").withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1))
    )
    order = Window.partitionBy("__source", "mix_pass").orderBy(F.xxhash64("__block", "mix_pass"), "__block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("mix_pass") + F.coalesce(F.sum("tokens").over(order), F.lit(0)) / F.col("total")
    served = passes.withColumn("before", before).where(
        # whole passes, and the blocks that begin (by their middle) within the budget of the last
        (F.col("mix_pass") + 1 <= F.col("passes")) | (F.col("before") + F.col("tokens") / F.col("total") / 2 <= F.col("passes"))
    )
    served = served.withColumn("length", F.col("tokens") / F.col("total"))
    end = F.max(F.col("before") + F.col("length")).over(Window.partitionBy("__source"))
    plan = served.select("__source", "__block", "mix_pass", (F.col("before") / end).alias("__start"), (F.col("length") / end).alias("__length"))
    within = F.pmod(F.xxhash64(F.col(key), F.col("mix_pass")), F.lit(1 << 20)) / F.lit(1 << 20)
    return (
        docs.withColumns({"__source": group, "__block": block})
        .join(broadcast_if_small(plan), ["__source", "__block"])
        .withColumn("mix_place", F.col("__start") + within * F.col("__length"))
        .drop("__source", "__block", "__start", "__length")
    )
