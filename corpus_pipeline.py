"""Prepares a corpus for training: from raw documents to a mixed set of tokens.

Each stage takes and returns documents.  ``run`` writes the result of a stage to
the shared folder before the next one reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteworks.llm import fertility, jobs, line_runs, mixing, similar_texts
from quoteworks.llm.common import stored, unused_name
from quoteworks.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and blank texts do not."""
    judged = fertility.judge_quality(docs, jobs.vocabulary("piece_bpe_32k.model"))
    return judged.where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs seen earlier.  Those left without a word by
    that go; texts that were blank or null before stay."""
    count = unused_name(docs)
    cleaned = line_runs.remove_repeated_runs(docs, removed=count)
    left = cleaned.where((F.col(count) == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, repeated rows included."""
    return similar_texts.keep_one_of_each(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weight of their source; null is a source too."""
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, none for a null or empty text."""
    return jobs.encoded_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.  An empty table gives an empty result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
