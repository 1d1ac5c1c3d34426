"""The corpus pipeline: from raw documents to training sequences.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all
documents the stage before kept.  ``run`` writes every stage's rows to the
shared checkpoint folder and reads them back for the next one, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import language_id, mixing, packing, secret_scan, shingle_join
from fleetlake.llm.token_ids import default_tokenizer_file
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no language fits better than another.

    Each row is judged by its text alone: null ids, nulls elsewhere and repeated rows stay as they are.
    """
    found = language_id.identify(docs, language_id.learn(docs), carry=docs.columns, prefix="__")
    return found.where("__accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id (a null id is the largest).

    Documents are told apart by id and text, so different texts that share an
    id, or have none, all stay; of repeated rows one stays.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))
    named = docs.withColumn("__name", name)
    found = staged(shingle_join.link(named.select("__name", "text"), key="__name"), "components")
    kept = found.where(F.col("__name") == F.col("component_id")).groupBy("__name").count()
    rows = named.join(broadcast_if_small(kept.select("__name")), "__name", "left_semi")
    # Texts are only moved to find repeated rows where there are any.
    return (rows if kept.where("count > 1").isEmpty() else rows.dropDuplicates(["__name"])).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, null and empty texts as they are."""
    return secret_scan.redact(docs, secret_scan.scan(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Serve small sources up to twice, so that no source dominates; every document is served, in mixed order.

    Repeated rows, null ids and a null source (a source of its own) count like all others.
    """
    return mixing.mix(docs).repartitionByRange("mix_place").sortWithinPartitions("mix_place").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents, repetitions included, into training sequences; a null text is an empty one."""
    return packing.pack(docs, default_tokenizer_file())


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
