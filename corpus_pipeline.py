"""Prepare a corpus for training: filter, remove repetition and benchmark passages, pack into sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontaminate import remove_overlaps
from tillsight.llm.lines import drop_repeated_lines
from tillsight.llm.packing import pack_documents
from tillsight.llm.queries import vocabulary_file
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.llm.toxicity import fit_toxicity, score_toxicity
from tillsight.session import state_dir
from tillsight.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from their labels."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, column="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of lines that repeat in other documents, also with small changes, one stays."""
    return drop_repeated_lines(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 10 or more words of benchmark items are cut; documents made mostly of them go."""
    return remove_overlaps(docs, read_table(spark, data_dir, "benchmark"), max_words=9)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [("toxicity", without_toxic), ("line_dedup", without_repeated_lines), ("near_dedup", without_copies),
          ("decontamination", without_benchmarks), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result stays in the session's shared folder."""
    folder = state_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
