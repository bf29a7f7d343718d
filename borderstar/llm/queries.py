"""Ready-to-run text jobs, each taking the session and a folder with the input tables.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.llm import (
    byte_pairs,
    fingerprints,
    language_model,
    metric_tree,
    near_duplicates,
    packing,
    passage_quality,
    phrases,
    pseudonyms,
    secret_scan,
    toxicity,
    warc,
)
from borderstar.llm.labelled import in_fold
from borderstar.llm.staging import ship_package
from borderstar.sources.tables import read_table
from borderstar.sources.workspace import work_dir


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables_dir, name)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, openly or inside encoded passages."""
    return secret_scan.scan_secrets(_table(spark, tables_dir)).drop("clean_text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of all documents, how much they resemble an edited form and the next one, and near copies."""
    return fingerprints.match_documents(_table(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and which one of each to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with digests of their byte-pair ids and of the text decoded from them."""
    encoded = byte_pairs.encode_documents(_table(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them, by whole-number inner product."""
    return metric_tree.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from three of four labelled folds."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels, in_fold(4, 2))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learnt from two of three labelled folds."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return passage_quality.score_quality(docs, labels, in_fold(3, 1))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document under a language model learnt from six of seven folds of them."""
    return language_model.score_documents(_table(spark, tables_dir), in_fold(7, 2))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload length and digest, and which pages repeat another one's payload."""
    return warc.page_records(warc.write_archives(_table(spark, tables_dir, "pages"), work_dir(spark, "archives"))).drop("intact")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that keep together most."""
    return phrases.collocations(_table(spark, tables_dir))
