"""I-Match fingerprints of documents.

Terms that are neither rare nor common characterise a text and survive small
edits.  The lexicon holds the terms within a band of inverse document
frequency and is divided at random into subsets.  Per subset, the text's
distinct terms are sorted and hashed; the hashes together are the fingerprint.
An edit changes only the hashes of the subsets whose terms it touches.

Everything runs as Spark expressions; no Python sees a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The band: terms in at least and at most this share of the documents.
RARE, COMMON = 1 / 200, 1 / 8
#: Random subsets that the whole lexicon is divided into: groups, and subsets of each.  Small
#: subsets hold one or two of a text's terms, so an edit leaves many of them untouched.
GROUPS, GROUP_SUBSETS = 8, 16
#: Rows sorted together to find each document's successor, and the most such buckets.
BUCKET_ROWS, MAX_BUCKETS = 4_000, 4_096


def terms(text: Column) -> Column:
    """Hashes of the text's distinct terms: runs of letters and digits, lower-cased."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", rare: float = RARE, common: float = COMMON) -> list[int]:
    """Hashes of the terms within the band, by their document frequency over all rows.

    With a rare bound of ``1/n``, at most ``n`` times the mean number of terms
    per document can qualify, however large the corpus.
    """
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    n = docs.count()
    band = F.col("count").between(max(2, math.ceil(rare * n)), max(2, math.floor(common * n)))
    return sorted(row.term for row in counts.where(band).select("term").collect())


def sign(rows: DataFrame, text: str, name: str, band: list[int]) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` as array ``name``.

    It has a hash per lexicon subset, null where the text has none of the
    subset's terms.  A text without any lexicon term has one hash, of all its
    terms, so equal texts always have equal fingerprints.
    """
    members = ", ".join(str(term) for term in band) or "null"
    every, own = f"__{name}_terms", f"__{name}_own"
    rows = rows.withColumn(every, terms(F.col(text)))
    rows = rows.withColumn(own, F.expr(f"array_sort(filter(`{every}`, t -> t IN ({members})))"))
    nothing = F.xxhash64(F.array().cast("array<bigint>"))

    def subset_hash(group: Column, s: Column) -> Column:
        members = F.filter(group, lambda t: F.pmod(F.shiftright(t, 32), F.lit(GROUP_SUBSETS)) == s)
        return F.pmod(F.nullif(F.xxhash64(members), nothing), F.lit(65_536))

    # Terms are dealt to groups first, so that each subset looks through its group only.
    groups = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.filter(own, lambda t: F.pmod(t, F.lit(GROUPS)) == g))
    subsets = F.sequence(F.lit(0), F.lit(GROUP_SUBSETS - 1))
    hashes = F.flatten(F.transform(groups, lambda group: F.transform(subsets, lambda s: subset_hash(group, s))))
    alone = F.array(F.xxhash64(F.array_sort(every)))
    return rows.withColumn(name, F.when(F.size(own) == 0, alone).otherwise(hashes)).drop(every, own)


def shown(fingerprint: str) -> Column:
    """The fingerprint as text: hexadecimal hashes, ``-`` for a subset without terms."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), ".", "-")


def likeness(one: str, other: str) -> Column:
    """Share of equal hashes among the subsets of which either text has terms, 0 to 1."""
    pairs = F.arrays_zip(F.col(one).alias("a"), F.col(other).alias("b"))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    return F.when(F.size(one) == F.size(other), F.coalesce(F.try_divide(equal, either), F.lit(0.0))).otherwise(0.0)


def with_next(rows: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """``rows`` with ``next_<c>`` for each ``carry`` column, from the row with the next larger ``key``.

    The last row is followed by the first.  Rows are dealt into buckets of
    neighbouring keys; the first row after each bucket joins it as a guest.
    Rows with equal keys follow each other by their ``carry`` columns; null
    keys come first.
    """
    buckets = min(MAX_BUCKETS, max(1, rows.count() // BUCKET_ROWS))
    steps = [i / buckets for i in range(1, buckets)]
    bounds = sorted({int(b) for b in rows.select(F.col(key).cast("double").alias("key")).approxQuantile("key", steps, 0.1 / buckets)}) if steps else []
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= F.col(key))
    rows = rows.withColumn("__bucket", F.size(above))
    firsts = rows.groupBy("__bucket").agg(F.min(key).alias("first"))
    every = Window.orderBy("__bucket")  # one row per bucket
    follower = F.coalesce(F.lead("first").over(every), F.min("first").over(Window.partitionBy(F.lit(0))))
    guests = firsts.select(F.col("__bucket").alias("__host"), follower.alias("__key"))
    guests = rows.join(F.broadcast(guests), F.col(key) == F.col("__key")).withColumn("__bucket", F.col("__host")).drop("__host", "__key")
    together = rows.withColumn("__guest", F.lit(False)).union(guests.withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__bucket").orderBy("__guest", key, *carry)
    return together.withColumns({f"next_{c}": F.lead(c).over(order) for c in carry}).where("not __guest").drop("__guest", "__bucket")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints respond to an edit: each text beside one that ends in its successor's beginning.

    The edited text keeps all but the last ``floor(n_chars / 2)`` characters
    and goes on with as many (or all) of the next document's first ones.
    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts
    count as empty; documents without any term are like nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    band = lexicon(rows)
    rows = with_next(sign(rows, "text", "own", band), "key", ["text", "own"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    rows = sign(rows, "edited", "changed", band)
    return rows.select(
        F.col("key").alias(key),
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        shown("own").alias("fingerprint"),
        shown("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"),
    )
