"""Exact top-k search by inner product with a vector-approximation file.

The file has two tables: exact vectors, and blocks of grid cells with one byte
per component. A search scans the cells alone, in pairs of a block and a block
of queries, for an upper and a lower bound of every score. Exact vectors are
then read in the order of their upper bounds: first the k most promising of
each query, and after them only those that can still beat the k-th result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.prefix import reused
from churnscope.session import new_output_dir
from churnscope.sources.files import written
from churnscope.sources.tables import read_table

K = 10
SCALE = 1024
BLOCK = 8192  # candidate vectors
QUERY_BLOCK = 512
CELLS = 256
BLOCKS_PER_TASK = 4


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE, *others: str) -> DataFrame:
    """``id``, ``vector`` and the columns ``others``; in a vector, each component is multiplied by ``scale`` and rounded down. Rows whose vector or a component is null or not finite are left out."""
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), *others)


def blocks(vectors: DataFrame, size: int, pack, schema: str) -> DataFrame:
    """One row for up to ``size`` vectors of one dimension: what ``pack`` makes of their places, ids and components."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        kept: dict[int, list] = {}

        def row(rows):
            places, ids, data = zip(*rows, strict=True)
            values = pack(np.array(places, np.int64), np.array(ids, np.int64), np.array(data, np.int64))
            return pa.record_batch([pa.array([v.tobytes() if isinstance(v, np.ndarray) else v]) for v in values], names)

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = kept.setdefault(len(r[2]), [])
                rows.append(r)
                if len(rows) == size:
                    yield row(kept.pop(len(r[2])))
        for rows in kept.values():
            yield row(rows)

    return vectors.select("place", "id", "vector").mapInArrow(run, schema)


def quantise(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, and per component the lowest value and the width of a cell."""
    low, high = data.min(axis=0), data.max(axis=0)
    width = (high - low) // CELLS + 1
    return ((data - low) // width).astype(np.uint8), low, width


def copies_before(ids: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each vector, how many smaller ids in the block have an equal one."""
    group = np.unique(data, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, group))
    new_group = np.diff(group[order], prepend=-1) != 0
    number = np.cumsum(new_group | np.concatenate([[True], ids[order][1:] != ids[order][:-1]]))
    out = np.empty(len(ids), np.int64)
    out[order] = number - np.maximum.accumulate(np.where(new_group, number, 0))
    return out


def approximation_file(vectors: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``vectors`` (with ``id`` and ``vector``) and their cells below ``path``; return both tables."""
    exact = written(vectors.withColumn("place", F.monotonically_increasing_id()), f"{path}/exact")

    def pack(places, ids, data):
        return data.shape[1], places, ids, copies_before(ids, data), *quantise(data)

    schema = "dim long, places binary, ids binary, copies binary, cells binary, low binary, width binary"
    return exact, written(blocks(exact, BLOCK, pack, schema), f"{path}/cells")


def possible(query_ids, queries, ids, copies, cells, low, width, k: int):
    """Per query: its number, the vectors of a block that may be among its k best, and their lower and upper bounds."""
    approximate = (cells * width + (low + (width - 1) / 2)) @ queries.T.astype(np.float64)
    # Half a cell each way, and room for rounding.
    largest = np.maximum(np.abs(low), np.abs(low + CELLS * width)).max()
    slack = np.abs(queries) @ ((width - 1) / 2) + 1 + 1e-12 * np.abs(queries).sum(axis=1) * largest
    for j, q in enumerate(query_ids):
        # Of equal vectors the smallest ids win: k, and the query's own.
        usable = np.flatnonzero((ids != q) & (copies <= k))
        middle = approximate[usable, j]
        if len(usable) > k:
            near = middle + 2 * slack[j] >= np.partition(middle, len(middle) - k)[len(middle) - k]
            usable, middle = usable[near], middle[near]
        yield j, usable, middle - slack[j], middle + slack[j]


def scan_cells(cells: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``place`` and ``upper`` bound of every pair that may be among the k best, by the cells alone."""
    asked = blocks(queries, QUERY_BLOCK, lambda places, ids, data: (data.shape[1], places, ids, data), "_dim long, _places binary, _ids binary, _data binary")
    names = ["query", "place", "lower", "upper"]

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                if r["dim"] != r["_dim"]:
                    continue
                load = lambda name, kind=np.int64: np.frombuffer(r[name], kind)
                places, query_places = load("places"), load("_places")
                block = load("ids"), load("copies"), load("cells", np.uint8).reshape(-1, r["dim"]), load("low"), load("width")
                for j, at, lower, upper in possible(load("_ids"), load("_data").reshape(-1, r["dim"]), *block, k):
                    yield pa.record_batch([pa.array(np.full(len(at), query_places[j])), pa.array(places[at]), pa.array(lower), pa.array(upper)], names)

    dealt = cells.repartition(cells.count() // BLOCKS_PER_TASK + 1)
    near = dealt.crossJoin(reused(asked)).mapInArrow(run, "query long, place long, lower double, upper double")  # of blocks, not of vectors
    whole = Window.partitionBy("query").orderBy(F.desc("lower")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return near.withColumn("least", F.nth_value("lower", k).over(whole)).where("least IS NULL OR upper >= least").select("query", "place", "upper")


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the k nearest rows of each query.

    Queries are the rows for which ``is_query`` holds; a query never finds
    rows with its own id. Ties go to the smaller id. Vectors are compared with
    those of the same dimension. Rows without an id or a usable vector take no
    part. Fewer than k others: all of them. An id on several query rows gets
    the k best results of all these rows together.
    """
    usable = vectors.where(F.col(id_col).isNotNull()).withColumn("_query", F.coalesce(is_query, F.lit(False)))
    whole = integer_vectors(usable, id_col, vector_col, scale, "_query").where(F.size("vector") > 0)
    exact, cells = approximation_file(whole, new_output_dir(vectors.sparkSession, "vectors"))
    queries = exact.where("_query")
    asked = queries.select(F.col("place").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("_vector"))

    turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("upper"), "place"))
    near = reused(scan_cells(cells, queries, k).withColumn("turn", turn))

    def read(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("vector", "_vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
        return pairs.select("query", "place").join(exact, "place").join(asked, "query").select("query", "query_id", F.col("id").alias(id_col), product.alias("score"))

    first = reused(read(near.where(F.col("turn") <= k)))
    reached = first.groupBy("query").agg(F.min("score").alias("reached"))
    more = read(near.where(F.col("turn") > k).join(reached, "query").where("upper >= reached"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return first.unionByName(more).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
