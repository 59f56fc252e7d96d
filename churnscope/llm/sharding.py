"""Even shards by longest-processing-time scheduling.

Rows with equal texts stay together. Groups, sorted by size, go to the least
loaded shard through a heap. Only groups large enough to matter are scheduled
one by one; the rest are first bundled by hash, so the heap holds a bounded
number of items whatever the size of the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.sources.tables import read_table

SHARDS = 8
SHARES = 4096  # a group above 1 / (SHARES * shards) of all bytes is scheduled by itself; so many bundles hold the rest
ROWS_PER_BLOCK = 100_000


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of each item: largest first, each to the least loaded shard."""
    heap, out = [(0, s) for s in range(shards)], {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def shard(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) for every row.

    A row's size is the UTF-8 length of its text plus one; null counts as the
    empty text. Shards get near equal sums of sizes, unless one group of equal
    texts is larger than a shard's share: it still stays together. Repeated
    rows get slots of their own. No rows: no shards.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total, count = groups.agg(F.sum("size"), F.count("*")).first()
    large = groups.where(F.col("size") * SHARES * shards > (total or 0))
    bundle = F.pmod(F.xxhash64("group"), F.lit(SHARES * shards)).cast("string")
    alone = {r["group"]: r["size"] for r in large.collect()}  # SHARES * shards at most, by their size
    rest = groups.join(F.broadcast(large.select("group")), "group", "left_anti").groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    placed = longest_first(alone | {r["bundle"]: r["size"] for r in rest.collect()}, shards)  # as many bundles at most
    plan = F.broadcast(docs.sparkSession.createDataFrame(list(placed.items()), "item string, shard int"))
    single, bundled = plan.toDF("group", "_own"), plan.toDF("_bundle", "_shared")
    dealt = rows.join(single, "group", "left").join(bundled, bundle == F.col("_bundle"), "left").withColumn("shard", F.coalesce("_own", "_shared"))
    return with_slots(dealt.select(F.col("id").alias(id_col), "size", "text_crc32", "shard"), id_col)


def with_slots(rows: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of each shard from 0. Blocks of rows are numbered apart and set off by the sizes of those before."""
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(rows.count() // ROWS_PER_BLOCK + 16))).checkpoint()
    sizes = rows.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(id_col, "text_crc32")) - 1
    numbered = rows.withColumn("_inside", inside).join(offsets, ["shard", "_block"])
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("_before") + F.col("_inside")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards have near equal bytes."""
    out = shard(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
