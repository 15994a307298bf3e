"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. ``run`` writes every stage below the shared folder before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm import decontaminate, near_duplicates, packing, quality
from fintally.llm.common import read_table, store, tokenizer_text


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels"))
    # The score has columns of its own, so the document is set aside whole.
    judged = quality.score_quality(docs.withColumn("_document", F.struct("*")), model)
    return judged.where("predicted = 1").select("_document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [("quality", keep_good_quality), ("near_duplicates", keep_one_of_each_group),
          ("decontamination", drop_benchmark_items), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
