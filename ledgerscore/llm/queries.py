"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``pages.parquet`` (page_id, url,
html) and ``embeddings.parquet`` (vec_id, embedding), and covers the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import bpe, context_tree, exact_dedup, licenses, pages, phrases, repeats, sharding, simhash, toxicity, whitening

SHARDS = 24


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def repeating_weight(number: int) -> float:
    """Sources in order weigh 5, 2, 1, 5, 2, 1 and so on."""
    return (5.0, 2.0, 1.0)[number % 3]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 24, its slot there, and its shard when there is one more."""
    shards = sharding.shard_documents(_documents(spark, tables_dir), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose texts are equal but for the case of A-Z, and the one of each group that stays."""
    return exact_dedup.mark_duplicates(_documents(spark, tables_dir))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every text and digests of its token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(_documents(spark, tables_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 3 differing bits."""
    marked = simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, most=3)
    return marked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text by a lexicon learned from the labels of four fifths of the documents."""
    docs, held_out = _documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet")).where(~held_out)
    scores = toxicity.score_documents(docs, toxicity.learn_lexicon(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document are in strings of 100 bytes that occurred before, and a digest of the rest."""
    found = repeats.repeated_spans(_documents(spark, tables_dir), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every text under a model of six sevenths of the documents, and under word counts."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = context_tree.score_texts(_documents(spark, tables_dir), training=~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents, how much of each is there, and where."""
    return licenses.find_licenses(_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to variance one: a row for each component."""
    found = whitening.whiten(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")), components=4, scale=256)
    listed = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return listed.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        "n",
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    table = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    found = pages.extract_articles(table, pages.learn_scores(table), keep=("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_documents(spark, tables_dir), least=10, most=2000).withColumnRenamed("language", "lang")
