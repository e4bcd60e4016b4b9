"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet, so a lost executor or a
restarted job never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tyrebook.llm.exact import drop_copies
from tyrebook.llm.neardup import drop_near_duplicates
from tyrebook.llm.packing import pack_documents
from tyrebook.llm.repeats import remove_repeats
from tyrebook.llm.toxicity import score_toxicity
from tyrebook.session import new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity models find rather toxic; without labels all score 0.5 and stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, labels, column="_toxicity").where("_toxicity <= 0.5").drop("_toxicity")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of equal ones."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that earlier documents have; ``n_chars`` follows the text."""
    cut = remove_repeats(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays the documents' tokens into training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
