"""Sums that grow with every micro-batch.

Each batch adds its own sums to a folder, under its number. A batch that a restarted stream delivers again
finds its sums there and adds nothing. Whoever reads the total adds the batches up, so a batch costs only
what arrives with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tyrebook.sources.sinks import RunFolder


class BatchSums:
    """Sums per key of everything a stream has delivered; ``reduce`` makes them from rows, ``add`` from sums."""

    def __init__(self, spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame],
                 add: Callable[[DataFrame], DataFrame], schema: str):
        self.run = RunFolder(spark, root)
        self.reduce, self.add, self.schema = reduce, add, schema

    def append(self, batch: DataFrame, batch_id: int) -> None:
        self.run.save(f"batch={batch_id}", lambda: self.reduce(batch))

    def current(self) -> DataFrame:
        spark, folders = self.run.spark, list(self.run.outputs("batch=*").values())
        return self.add(spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema))

    def start(self, stream: DataFrame, checkpoint: str, trigger_once: bool = True):
        """Follows a stream from where ``checkpoint`` left off."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.append)
        return (writer.trigger(availableNow=True) if trigger_once else writer).start()
