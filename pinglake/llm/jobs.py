"""Text corpus jobs over a folder of tables. Each takes the session and the
folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.clustering import clustering_report
from pinglake.llm.decontaminate import contamination_report
from pinglake.llm.line_dedup import repeated_line_report
from pinglake.llm.mixing import mixing_report
from pinglake.llm.near_dedup import near_duplicate_report
from pinglake.llm.packing import packing_report
from pinglake.llm.pii import find_personal_data
from pinglake.llm.quality_rules import quality_report
from pinglake.llm.token_files import tokenize
from pinglake.llm.toxicity import score_toxicity
from pinglake.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document quotes benchmark items, and which."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and index them from what was written."""
    return tokenize(read_table(spark, tables_dir, "documents"), tokenizer_path())


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return mixing_report(read_table(spark, tables_dir, "documents"))


def near_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of two words."""
    return near_duplicate_report(read_table(spark, tables_dir, "documents"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat or nearly repeat an earlier line."""
    return repeated_line_report(read_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def centroid_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding vector, around eight centroids."""
    return clustering_report(read_table(spark, tables_dir, "embeddings"))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing_report(read_table(spark, tables_dir, "documents"), tokenizer_path())
