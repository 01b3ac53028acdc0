"""From raw documents to token ids for training, in five stages.

Toxic texts go, then exact and near-duplicates; what is left is mixed by source
to target weights and encoded.  Each stage takes ``(spark, docs, tables_dir)``
and returns a table that is written as Parquet and read as the next one's
``docs``.  ``tables_dir`` holds ``documents.parquet`` and ``labels.parquet``;
the file of the tokenizer is in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import bpe, exact_dedup, mixing, simhash, toxicity
from ledgerscore.llm.common import written
from ledgerscore.llm.queries import repeating_weight


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels doesn't reject."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of three words that differ in 3 bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, most=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix as large as the documents, with each source's share by its weight."""
    mixed = mixing.mixed_documents(docs, mixing.SourceMix(docs, repeating_weight))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, their number, and whether decoding them gives the text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, vocabulary, checked=True).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents of ``tables_dir`` to their token ids."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
