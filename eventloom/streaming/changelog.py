"""Incremental jobs with Structured Streaming: a keyed aggregate kept as a changelog.

The stream's stateful aggregate runs in update mode; every micro-batch's updated
keys are written once under the batch id, so a batch that runs again after a
restart adds nothing.  The current table is the newest version of each key.
From time to time it is written as a whole, and readers skip the batches before.
Progress and aggregation state live in the checkpoint folder, the state in
RocksDB, which holds more keys than an executor's memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import checkpoint_dir
from eventloom.sources.ledger import committed, write_once

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_changelog(stream: DataFrame, key: str, aggs: list[Column], out: str, checkpoint: str, trigger_available_now: bool = True,
                  then: Callable[[DataFrame, int], None] | None = None, compact_every: int = 50) -> None:
    """Runs ``stream.groupBy(key).agg(*aggs)`` to completion of the available input.

    ``then`` gets the updated keys of each batch and the batch id after they are
    written; it must do nothing new when a batch comes again.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not write_once(batch.withColumn("_batch", F.lit(batch_id)), out, f"batch-{batch_id:010d}"):
            # Reading all rows of a batch is what stores its state.
            batch.write.format("noop").mode("overwrite").save()
        if then:
            then(spark.read.parquet(*[f"{out}/{name}" for name in _since(spark, out, batch_id)[1]]).where(F.col("_batch") == batch_id), batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_once(_newest(spark, out, key), out, f"all-{batch_id:010d}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        q = (stream.groupBy(key).agg(*aggs).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
        q = q.trigger(availableNow=True) if trigger_available_now else q
        handle = q.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    handle.awaitTermination()
    if handle.exception() is not None:
        raise RuntimeError(str(handle.exception()))


def _since(spark: SparkSession, out: str, first: int = 0) -> tuple[str | None, list[str]]:
    """The newest whole table, and the batches after it from ``first`` on."""
    names = committed(spark, out)
    number = lambda name: int(name.split("-")[1])
    whole = max((n for n in names if n.startswith("all-")), default=None)
    after = max(first, number(whole) + 1) if whole and not first else first
    return whole, [n for n in names if n.startswith("batch-") and number(n) >= after]


def _newest(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The newest row of each key with its batch id."""
    whole, batches = _since(spark, out)
    log = spark.read.parquet(*[f"{out}/{name}" for name in ([whole] if whole else []) + batches])
    columns = [c for c in log.columns if c != key]
    return log.groupBy(key).agg(F.max_by(F.struct(*columns), "_batch").alias("_row")).select(key, "_row.*")


def current_table(spark: SparkSession, out: str, key: str) -> DataFrame:
    return _newest(spark, out, key).drop("_batch")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
