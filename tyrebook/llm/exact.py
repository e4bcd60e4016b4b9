"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed size. The distinct blocks are sorted and numbered, so that a
block's number stands for its content. Then adjacent numbers are paired, the distinct pairs are sorted
and numbered in turn, and so on until one number is left for each document. Two documents have the
same number, at the same level, just if their texts are equal.

Rows find the number of a block by a 128-bit hash. That this hash tells all blocks of the corpus apart
is checked against the blocks themselves; otherwise another seed is taken. So blocks cross the
network once, after repeats within a task are dropped, and everything later moves only numbers.
Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tyrebook.llm.names import set_aside
from tyrebook.session import materialize

BLOCK_CHARS = 16384
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def number(df: DataFrame, *keys: str, order: str) -> DataFrame:
    """Numbers the distinct rows of ``df`` in sort order within each partition; returns keys and name."""
    return materialize(df.distinct().sortWithinPartitions(order, *keys).select(*keys, F.monotonically_increasing_id().alias("name")))


def name_texts(docs: DataFrame) -> DataFrame:
    """One row for each distinct (doc_id, text): its digest, number of rows, level and name.

    The digest only tells apart rows that bear the same doc_id.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    split = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    blocks = (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), split.alias("blocks"))
              .select("doc_id", "text_sha256", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("place", "block")))
    for seed in count():
        hashed = blocks.withColumns({"h1": F.xxhash64(F.lit(seed), "block"), "h2": F.xxhash64("block", F.lit(seed))})
        names = number(hashed.select("h1", "h2", "block"), "h1", "h2", order="block")
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            break
    named = materialize(hashed.drop("block").join(names, ["h1", "h2"])
                        .groupBy("doc_id", "text_sha256", "n_blocks", "place", "name").agg(F.count("*").alias("n_rows")))

    done = named.where("n_blocks = 1").select("doc_id", "text_sha256", "n_rows", F.lit(0).alias("level"), "name")
    rest = named.where("n_blocks > 1").drop("n_blocks")
    for level in count(1):
        if rest.isEmpty():
            return done
        pairs = rest.groupBy("doc_id", "text_sha256", (F.col("place") / 2).cast("int").alias("place")).agg(
            F.first("n_rows").alias("n_rows"), F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = number(pairs.select("left", "right"), "left", "right", order="left")
        last = F.max("place").over(Window.partitionBy("doc_id", "text_sha256")) == 0
        named = materialize(pairs.join(names, ["left", "right"]).drop("left", "right").withColumn("last", last))
        done = done.unionByName(named.where("last").select("doc_id", "text_sha256", "n_rows", F.lit(level).alias("level"), "name"))
        rest = named.where("not last").drop("last")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty, and empty texts are
    copies of each other. Of a group the row with the largest doc_id is kept, and just one if that
    repeats; null is smaller than any id.
    """
    named = name_texts(docs)
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    return (named.join(groups, ["level", "name"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies, with all their columns; see ``find_copies``."""
    return set_aside(docs, ("doc_id", "text"), keep_latest)


def keep_latest(docs: DataFrame) -> DataFrame:
    """``drop_copies`` for documents whose other columns can't clash."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    keyed = docs.withColumn("_sha256", F.sha2(normalized(F.col("text")), 256))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_sha")), "left_semi")
            .dropDuplicates(["doc_id", "_sha256"]).drop("_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
