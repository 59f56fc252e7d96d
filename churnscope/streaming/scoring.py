"""Score arriving scoring requests once each, surviving restarts and redeliveries.

The request files are read as a stream. Redelivered copies are removed with
streaming deduplication on request_id (its state lives in the checkpoint, so
a copy arriving in any later batch, out of order or late, is still dropped).
Valid requests are scored with a linear run's terms and appended to a
Parquet sink; rejected ones go to a quarantine sink with their reason. Both
sinks commit through the checkpoint, so a restart resumes without loss or
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import linear as L
from churnscope.operators import requests as R


def stream_source(path: str) -> str:
    """A folder streams every file that arrives in it; a single file is streamed through a
    one-file glob, since the file source lists folders or globs."""
    import os

    from churnscope.session import local_path

    if "://" not in path or path.startswith("file:"):
        if os.path.isfile(local_path(path)) and path[-1] not in "]*?":
            return f"{path[:-1]}[{path[-1]}]"
    return path


DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


BATCH_BYTES = 1 << 30


def request_files(spark: SparkSession, source: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The files as a stream, in batches by size: every batch costs a round of tasks and their reports, however many files it holds."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(stream_source(source))


def append(df: DataFrame, out_dir: str, name: str, *partition_by: str, available_now: bool = True):
    """Start appending a stream to the table ``name``; progress is kept in a checkpoint beside it.

    State that only grows, such as the ids of all requests seen, lies in RocksDB on local disks, not on the heap.
    """
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    w = df.writeStream.format("parquet").option("path", f"{out_dir}/{name}").partitionBy(*partition_by).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/{name}"
    ).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_scoring(spark: SparkSession, source: str, schema, features, run: L.LinearRun, out_dir: str,
                  batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    """Start the scoring and quarantine queries; returns both StreamingQuery handles."""
    once = request_files(spark, source, schema, batch_bytes).dropDuplicates(["request_id"])
    parsed = R.parse_payloads(once, features)
    scored = L.score(parsed.where("valid"), run, ["request_id", "customer_id"]).select(
        "request_id", "customer_id", "run_id", "probability", "prediction"
    )
    rejected = parsed.where("NOT valid").select("request_id", "customer_id", "received_at", "channel", "payload", "reason")
    return append(scored, out_dir, "scored", available_now=available_now), append(rejected, out_dir, "quarantine", available_now=available_now)


def run_until_caught_up(spark: SparkSession, source: str, schema, features, run: L.LinearRun, out_dir: str,
                        batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every request available now and return the scored sink."""
    q1, q2 = start_scoring(spark, source, schema, features, run, out_dir, batch_bytes)
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{out_dir}/scored")
