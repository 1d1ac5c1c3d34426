"""Reproducible, partitioning-independent row buckets.

``randomSplit`` changes with the number and order of partitions even under a
fixed seed, so model splits hash a row key instead: the bucket is the first
eight hex digits of ``md5('<seed>:<key parts joined by :>')`` read as an
integer, modulo 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(seed: int, *parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])


def key_md5(seed: int, *parts: Column | str) -> Column:
    """Hex md5 of the seeded key text; also orders rows reproducibly."""
    return F.md5(key_text(seed, *parts))


def key_bucket(seed: int, *parts: Column | str, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a row key (integer column)."""
    head = F.substring(key_md5(seed, *parts), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")
