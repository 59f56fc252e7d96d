"""An hourly monitor of the scoring service, kept from the stream of requests.

Two append-only tables hold the facts, partitioned by day: every delivery
with its hour and channel, and every distinct request with its outcome. Both
commit through a checkpoint, so a restart neither loses nor repeats a row,
and late rows count in their own hour. The monitor is a sum over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import linear as L
from churnscope.operators import requests as R
from churnscope.streaming.scoring import BATCH_BYTES, append, request_files

WHEN = ["hour", "channel"]
DELIVERIES = "hour timestamp, channel string, day date"
REQUESTS = "hour timestamp, channel string, valid boolean, prediction int, probability double, day date"


def start_monitor(spark: SparkSession, source: str, schema, features, run: L.LinearRun, out_dir: str, batch_bytes: int = BATCH_BYTES):
    """Start both fact streams over the requests available now; returns their handles."""
    slot = {"hour": F.date_trunc("hour", "received_at"), "day": F.to_date("received_at")}
    rows = request_files(spark, source, schema, batch_bytes)
    deliveries = rows.withColumns(slot).select(*WHEN, "day")
    parsed = R.parse_payloads(request_files(spark, source, schema, batch_bytes).dropDuplicates(["request_id"]), features)
    scored = L.score(parsed.withColumns(slot), run, [*WHEN, "day", "valid"])
    requests = scored.select(
        *WHEN, "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("prediction", "probability")], "day"
    )
    return append(deliveries, out_dir, "deliveries", "day"), append(requests, out_dir, "requests", "day")


def monitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monitor as of now: deliveries, requests, rejected, flagged and mean_probability per hour and channel."""
    deliveries = spark.read.schema(DELIVERIES).parquet(f"{out_dir}/deliveries")
    requests = spark.read.schema(REQUESTS).parquet(f"{out_dir}/requests")
    outcomes = requests.groupBy(*WHEN).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("prediction") == 1).alias("flagged"), F.avg("probability").alias("mean_probability"),
    )
    volume = deliveries.groupBy(*WHEN).agg(F.count(F.lit(1)).alias("deliveries"))
    return volume.join(outcomes, WHEN, "left").select(
        *WHEN, "deliveries", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("requests", "rejected", "flagged")], "mean_probability"
    )


def monitor_until_caught_up(spark: SparkSession, source: str, schema, features, run: L.LinearRun, out_dir: str,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in every request available now and return the monitor."""
    for query in start_monitor(spark, source, schema, features, run, out_dir, batch_bytes):
        query.awaitTermination()
    return monitor_table(spark, out_dir)
