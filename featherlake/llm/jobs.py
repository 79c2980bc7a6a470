"""Training-data jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.llm import (context_tree, filter_audit, mixing, neighbours, packing, pieces, repetition, secrets,
                             simhash, toxicity)
from featherlake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document so that sources share the words by weight."""
    return mixing.document_mix(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from a fresh ledger."""
    return secrets.document_secrets(read_table(spark, tables_dir, "documents"), secrets.new_ledger(spark))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labels."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def piece_segmentations(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document in pieces, with its three best segmentations."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), model_path or piece_model())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def text_code_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a byte model of six sevenths of them."""
    return context_tree.score_documents(read_table(spark, tables_dir, "documents"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much."""
    return repetition.judge(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per language, in each order in which they could be applied."""
    return filter_audit.audit_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
        {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document as token pieces packed into sequences of 1024, with a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
