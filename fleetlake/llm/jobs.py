"""The corpus operators applied to the landed tables.

Each job reads whole tables from ``<tables_dir>/<table>.parquet`` and returns
one operator's full result, reduced to keys, positions and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import new_run_folder
from fleetlake.llm import (
    html_text, imatch, language_id, lexical_search, mixing, nearest, packing, secret_scan, sharding, shingle_join, spelling, token_files, url_rules,
)
from fleetlake.llm.token_ids import default_tokenizer_file

#: Which URLs a crawl may keep, by host and path.
URL_RULES = (
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of the learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.learn(docs.where(~held_out))
    found = language_id.identify(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), default_tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and list what they hold."""
    path = new_run_folder(spark, "token-files")
    token_files.write(table(spark, tables_dir, "documents"), path, default_tokenizer_file())
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by word 5-grams that overlap by three quarters or more."""
    return shingle_join.link(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be kept, and by which rule."""
    return url_rules.judge(table(spark, tables_dir, "pages"), URL_RULES)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, tokens and rows; equal texts share a shard."""
    placed = sharding.shard(table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long token in the documents, with the forest's verdict whether it is a secret."""
    found = secret_scan.scan(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which documents are served so that sources are mixed, none of them more than twice."""
    return mixing.mix(table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_place")


def edit_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited texts and of the next document."""
    return imatch.compare_with_edits(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth vector, among all."""
    return nearest.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the common form that it misspells, if any."""
    return spelling.variants(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    return html_text.extract(table(spark, tables_dir, "pages"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
