"""Request feeds: raw submissions that the batch jobs validate and post.

A feed may deliver a request twice; rows equal in ``request_id`` are copies,
so each request is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrebook.sources.ledger import table_path


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return feed.dropDuplicates(["request_id"])


def read_feed(spark: SparkSession, root: str, name: str, dedupe: bool = True) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return distinct_requests(df) if dedupe else df
