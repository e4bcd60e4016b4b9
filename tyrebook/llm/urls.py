"""URL filtering: a blocked Bloom filter in front of an exact hash join.

A list of rules (host, path, verdict) may hold many millions of entries. Each entry is hashed into a
Bloom filter made of 512-bit blocks, so that a lookup touches one cache line. A URL is looked up once
for every shape of rule (labels in the host, characters in the path) that could fit it. The few
lookups that the filter passes go to a hash join with the list, which removes false positives.
The filter has at most ``MOST_BLOCKS`` blocks (32 MB), however long the list is; a longer list lets
more lookups through to the join and changes no verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tyrebook.llm.names import set_aside

MOST_BLOCKS = 1 << 19
RULES_PER_BLOCK = 32
BLOCK_WORDS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def key_hashes(host: Column, path: Column) -> list[Column]:
    return [F.xxhash64(host, path).alias("block_hash"), F.xxhash64(F.lit("bits"), host, path).alias("bit_hash")]


def build_filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """The filter's blocks; each rule sets one bit in each of the eight words of its block."""
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(bit_hash, {6 * k}) & 63 as int))")).alias(f"w{k}")
            for k in range(BLOCK_WORDS)]
    rows = (rules.select(*key_hashes(F.col("host"), F.col("path")))
            .groupBy(F.pmod("block_hash", F.lit(blocks)).alias("block")).agg(*bits).toArrow())
    held = np.zeros((blocks, BLOCK_WORDS), np.int64)
    for k in range(BLOCK_WORDS):
        held[rows["block"].to_numpy(), k] = rows[f"w{k}"].to_numpy()
    return held.view(np.uint64)


def match_urls(urls: DataFrame, rules: DataFrame, column: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict to each row of ``urls``.

    A rule (host, path, verdict) fits its host and all hosts below it, if the URL's path starts with
    the rule's. The longest rule that fits decides; of equally long ones that with the longer host,
    and ``block`` before ``allow``. Without a fitting rule, ``rule`` is null and the URL isn't listed,
    so it is allowed. A null URL, or one without ``://``, has an empty host and path. Rules with a
    null in any column are ignored. Columns of ``urls`` that bear one of the four names are replaced;
    rows that repeat are all kept.
    """
    return set_aside(urls.withColumn("_url", F.col(column)), ("_url",), lambda urls: find_rules(urls, rules))


def find_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``match_urls`` for the column ``_url``, which goes, and other columns that can't clash."""
    spark = urls.sparkSession
    located = F.expr("case when contains(_url, '://') then substring(_url, locate('://', _url) + 3) end")
    host = F.translate(F.coalesce(F.regexp_extract(located, "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)
    urls = urls.withColumns({"host": host, "path": F.coalesce(F.regexp_extract(located, "^[^/?#]*([^?#]*)", 1), F.lit(""))}).drop("_url")

    rules = rules.select("host", "path", "verdict").dropna().where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    shapes = (rules.groupBy((F.size(F.split("host", "[.]"))).alias("labels"), F.length("path").alias("chars"))
              .count().orderBy("labels", "chars").collect())
    blocks = 1 << int(np.ceil(np.log2(max(1, min(MOST_BLOCKS, sum(s["count"] for s in shapes) / RULES_PER_BLOCK)))))
    held = spark.sparkContext.broadcast(build_filter(rules, blocks))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = held.value[batch["block_hash"].to_numpy() % blocks]
            bits = batch["bit_hash"].to_numpy().view(np.uint64)[:, None] >> np.arange(0, 6 * BLOCK_WORDS, 6, dtype=np.uint64)
            hit = (block >> (bits & np.uint64(63)) & np.uint64(1)).all(axis=1)
            yield batch.filter(pa.array(hit)).select(["host", "path", "rule_host", "rule_path"])

    pairs = urls.select("host", "path").distinct()
    tried = F.array(*(F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["chars"]).alias("chars")) for s in shapes)) \
        if shapes else F.expr("cast(array() as array<struct<labels: int, chars: int>>)")
    lookups = (pairs.select("host", "path", F.explode(tried).alias("s"))
               .where("size(split(host, '[.]')) >= s.labels and length(path) >= s.chars")
               .select("host", "path", F.expr("substring_index(host, '.', -s.labels)").alias("rule_host"),
                       F.expr("left(path, s.chars)").alias("rule_path")))
    hits = (lookups.select("*", *key_hashes(F.col("rule_host"), F.col("rule_path")))
            .mapInArrow(probe, "host string, path string, rule_host string, rule_path string"))
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    best = F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                    F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host")))
    found = hits.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best"))
    return (urls.join(found, ["host", "path"], "left")
            .select(*(urls[c] for c in urls.columns), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page by a short list of hosts and sections."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return match_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
