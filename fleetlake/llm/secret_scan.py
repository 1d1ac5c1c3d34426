"""Secret scan: a random forest sorts real secrets from look-alikes.

Every long run of token characters in a text is a candidate, and so is every
value assigned to a credential's name, however short.  Most are order numbers, identifiers or just long words.  The forest judges a candidate by its
length, how its characters alternate, how much of it dictionary words explain,
the path it was found in and the words around it.

It learns from labelled findings.  Where none are given, findings that are
clear by their surroundings serve: a value assigned to a credential's name is
a secret, a number or a word in running text is not.  Drawn keys of common
forms, words and numbers join them, so it also works where a table names no
secret.  The forest sees every labelled finding a second time without its
surroundings: it must judge the value itself, and finds secrets without their
names.

Everything runs as Spark expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged

#: Characters of a candidate that needs no name, and how many there are at least.
LEAST_LENGTH = 16
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
#: Names that credentials are assigned to.
CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer)"
#: Such a name up to the value assigned to it; a value, in quotes or up to the next space without closing punctuation.
ASSIGNMENT = CREDENTIAL.replace("(", "(?:").replace("(?:?", "(?") + r"[^\s:=]*\s*[:=]+>?\s*[(\[]*"
ASSIGNED = r"""("[^"\s]+|'[^'\s]+|`[^`\s]+|[^\s"'`](?:\S*[^\s"'`,;.)\]}])?)"""
#: Frequent words that make up the dictionary.
DICTIONARY_WORDS = 300
#: Labelled findings of each kind that the forest is fitted on, at most.
MAX_TRAINING_ROWS = 10_000
#: Drawn examples of each kind that join findings labelled by their surroundings.
EXAMPLES = 1_000
FEATURES = ["length", "digits", "switches", "variety", "explained", "path", "assigned", "named"]
REDACTED = "[secret]"


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of two to twelve letters, over all rows, longest first."""
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{2,12}\b"), F.lit(0)))
    top = docs.select(words.alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return sorted((row.word for row in top.collect()), key=lambda w: (-len(w), w))


def findings(docs: DataFrame, words: list[str], key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """A row per candidate: ``key``, ``place`` (its word's number), ``value`` and the ``FEATURES``.

    A null or empty text has none.  A null path is a path of its own.
    """
    parts = F.split(F.col(text), r"\s+")
    rows = docs.where(F.col(text).rlike(f"{CANDIDATE}|{ASSIGNMENT}")).select(F.col(key).alias("key"), F.col(path).alias("source"), parts.alias("words"))

    def worth_a_look(i: Column) -> Column:
        word, last = F.get("words", i), F.coalesce(F.get("words", i - 1), F.lit(""))
        return (F.length(word) >= LEAST_LENGTH) | word.contains(":") | word.contains("=") | F.right(last, F.lit(2)).rlike("[:=]>?$")

    rows = rows.select("*", F.explode(F.filter(F.sequence(F.lit(0), F.size("words") - 1), worth_a_look)).alias("place"))
    near = F.concat_ws(" ", F.get("words", F.col("place") - 2), F.get("words", F.col("place") - 1), F.get("words", F.col("place")))
    rows = rows.select("key", "source", "place", near.alias("near"), F.get("words", "place").alias("word"))
    # Only values in the last of the near words: the others have places of their own.
    given = F.regexp_extract_all("near", F.lit(rf"{ASSIGNMENT}(?>{ASSIGNED})(?=\S*$)"), F.lit(1))
    given = F.transform(given, lambda v: F.regexp_replace(v, "^[\"'`]", ""))
    rows = rows.withColumn("given", given)
    found = rows.select("*", F.explode(F.array_union(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)), "given")).alias("value"))
    found = found.withColumn("given", F.array_contains("given", F.col("value")))
    return measure(found, words).select("key", "place", "value", *FEATURES)


def measure(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with the ``FEATURES`` of each ``value``, from the words ``near`` it and its ``source``.

    ``given`` tells values that are known to be assigned to a credential's name.
    """
    known = "|".join(words) or "$"
    before = F.expr("left(near, greatest(locate(value, near) - 1, 0))")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.length("value")

    return found.select(
        "*",
        F.length("value").cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])").alias("switches"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("variety"),
        (1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / F.length("value")).alias("explained"),
        F.pmod(F.xxhash64("source"), F.lit(32)).cast("double").alias("path"),
        (F.col("given") | before.rlike(r"[=:]\s*[\"'`(\[]*$")).cast("double").alias("assigned"),
        (F.col("given") | before.rlike(CREDENTIAL)).cast("double").alias("named"),
    )


def clear_label() -> Column:
    """1 for a finding that is a secret by its surroundings, 0 for one that isn't, null where unclear."""
    named, assigned = F.col("named") == 1, F.col("assigned") == 1
    secret = named & assigned & (F.col("digits") > 0) & ((F.col("digits") < 1) | (F.col("length") >= LEAST_LENGTH))
    plain = ~F.col("value").rlike("[0-9][A-Za-z]|[A-Za-z][0-9]")  # words, numbers, or both with signs between them
    word = (F.col("explained") == 1) & (F.col("length") < LEAST_LENGTH)
    return F.when(secret, 1.0).when(word | (~named & ~assigned & plain), 0.0)


def examples(spark: SparkSession, words: list[str]) -> DataFrame:
    """``FEATURES`` and ``label`` of drawn keys of common forms (1), and of numbers and runs of ``words`` (0)."""
    sha = F.sha2(F.col("id").cast("string"), 256)
    signs = F.base64(F.unhex(sha))
    plain = F.regexp_replace(signs, "[+/=]", "")
    hashes = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(max(1, len(words)))).cast("int") for i in range(8)]
    some = [F.get(F.array(*map(F.lit, words or ["word"])), h) for h in hashes]
    number = F.abs(F.xxhash64("id")).cast("string")
    keys = [F.left(sha, F.lit(32)), F.left(sha, F.lit(40)), sha, F.left(signs, F.lit(40)), F.left(F.upper(plain), F.lit(20)), F.concat(F.lit("key_"), F.left(plain, F.lit(36)))]
    harmless = [number, F.concat(*some), F.concat_ws("-", *some), F.concat_ws("/", F.left(number, F.lit(4)), *some[:5])]
    drawn = []
    for label, forms in ((1.0, keys), (0.0, harmless)):
        value = F.get(F.array(*forms), F.pmod("id", F.lit(len(forms))).cast("int"))
        drawn.append(spark.range(0, EXAMPLES, 1, 1).select(F.col("id").cast("string").alias("source"), value.alias("value"), F.lit(label).alias("label")))
    return measure(drawn[0].union(drawn[1]).withColumns({"near": F.col("value"), "given": F.lit(False)}), words).select(*FEATURES, "label")


def train(labelled: DataFrame, more: DataFrame | None = None) -> PipelineModel | None:
    """A forest fitted on ``labelled`` findings (column ``label``: 1 or 0, null rows are left out).

    At most ``MAX_TRAINING_ROWS`` of each label are used, drawn by the hash of
    their value, once as they are and once as if they stood without a name,
    and all of ``more``.  None if only one label occurs.
    """
    draw = F.xxhash64("value", "key", "place")
    columns = [*FEATURES, "label"]
    kinds = [labelled.where(F.col("label") == kind).orderBy(draw).limit(MAX_TRAINING_ROWS).select(columns) for kind in (0.0, 1.0)]
    rows = kinds[0].union(kinds[1])
    rows = rows.union(rows.withColumns({"assigned": F.lit(0.0), "named": F.lit(0.0)}))
    rows = (rows if more is None else rows.union(more)).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=17, featureSubsetStrategy="sqrt", labelCol="label")
        return PipelineModel([assembler, forest.fit(assembler.transform(rows))])
    finally:
        rows.unpersist()


def scan(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``key``, ``place``, ``value``, ``score`` and ``secret`` of every candidate.

    ``labelled`` holds findings (see ``findings``) with a ``label``; without
    it, or if it has one label only, the clear ones among the table's own
    findings and drawn ``examples`` serve.
    """
    words = dictionary(docs, text)
    found = staged(findings(docs, words, key, text, path), "secret-findings")  # read for labels, training and verdicts
    model = None if labelled is None else train(labelled)
    if model is None:
        model = train(found.withColumn("label", clear_label()), examples(docs.sparkSession, words))
    judged = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.select(F.col("key").alias(key), "place", "value", "score", (F.col("score") >= 0.5).alias("secret"))


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``found`` replaced by ``[secret]``; all rows and columns stay.

    A secret is replaced wherever its text has it.  Only short ones that could
    be a usual word or number are left where they aren't assigned to a
    credential's name.
    """
    secrets = found.where("secret").groupBy(F.col(key).alias("__key")).agg(F.array_sort(F.collect_set("value")).alias("__secrets"))
    longest_first = F.reverse(F.array_sort(F.transform("__secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("value")))))

    def without(t: Column, secret: Column) -> Column:
        value = secret["value"]
        telling = (secret["n"] >= LEAST_LENGTH) | ((secret["n"] >= 6) & value.rlike("[0-9]") & value.rlike("[^0-9.,:/-]"))
        quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        assigned = F.concat(F.lit(f"({ASSIGNMENT}[\"'`]?)"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(telling, F.replace(t, value, F.lit(REDACTED))).otherwise(F.regexp_replace(t, assigned, F.lit(f"$1{REDACTED}")))

    clean = F.aggregate(longest_first, F.col(text), without)
    joined = docs.join(broadcast_if_small(secrets), F.col(key) == F.col("__key"), "left")
    return joined.withColumn(text, F.when(F.col("__secrets").isNull(), F.col(text)).otherwise(clean)).select(docs.columns)
