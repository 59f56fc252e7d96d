"""Removal of lines that repeat across documents, as per-document keep bitmaps.

Only hashes of lines are shuffled. They are grouped by hash and document
first, so a line that a third of all documents share spreads over many tasks;
the small counts and largest documents per line meet in a second step. The
result is a run-length compressed bitmap per document, and ``apply_bitmaps``
cuts the text with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import SPACE, ascii_lower
from churnscope.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5


def lines_of(text: Column) -> Column:
    """The lines of a text; null and the empty text have one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def dropped_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """``id``, ``version`` (hash of the text) and the sorted positions of the lines to drop."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"), F.posexplode(lines_of(F.col(text_col))).alias("position", "line"))
    keyed = rows.withColumn("key", ascii_lower(F.btrim("line", F.lit(SPACE)))).where(F.char_length("key") >= min_chars)
    hashed = keyed.select(F.md5(F.col("key").cast("binary")).alias("hash"), "id", "version", "position")
    ranged = hashed.repartitionByRange("hash", "id", "version", "position").sortWithinPartitions("hash", F.desc("id"), "version", "position")
    # The order only puts equal lines side by side; no result depends on it.
    per_doc = ranged.groupBy("hash", "id").agg(F.lit(1).alias("one"))
    common = per_doc.groupBy("hash").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)
    lost = ranged.join(common.select("hash", "keeper"), "hash").where(~F.col("id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("id", "version").agg(F.array_sort(F.collect_set("position")).alias("dropped"))


def keep_runs(n_lines: Column, dropped: Column) -> Column:
    """The lines that stay, as runs (``start``, ``length``): a compressed bitmap."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(n_lines))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1),
        lambda i: F.struct((F.get(ends, i - 1) + 1).alias("start"), (F.get(ends, i) - F.get(ends, i - 1) - 1).alias("length")),
    )
    return F.filter(runs, lambda r: r["length"] > 0)


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The input rows with ``n_lines``, ``n_dropped`` and ``keep``, the runs of lines that stay.

    Lines are compared without ASCII white space at both ends and with A-Z
    lower-cased. One of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the document with the largest id.
    Rows with the same id are one document. Rows without an id are one
    document too, and never the one that keeps a line. Columns of ``docs``
    named like the added ones are replaced.
    """
    lost = dropped_lines(docs, id_col, text_col, min_chars, min_docs).toDF("_id", "_version", "_dropped")
    kept = docs.drop(*({"n_lines", "n_dropped", "keep"} - {id_col, text_col}))
    matches = kept[id_col].eqNullSafe(lost["_id"]) & (F.xxhash64(kept[text_col]) == lost["_version"])
    out = kept.join(lost, matches, "left").withColumn("_dropped", F.coalesce("_dropped", F.array().cast("array<int>")))
    n = F.size(lines_of(F.col(text_col)))
    return out.select(*[kept[c] for c in kept.columns], n.alias("n_lines"), F.size("_dropped").alias("n_dropped"), keep_runs(n, F.col("_dropped")).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``keep``, joined again."""
    lines = lines_of(text)
    return F.array_join(F.flatten(F.transform(keep, lambda r: F.slice(lines, r["start"] + 1, r["length"]))), "\n")


def apply_bitmaps(bitmaps: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the text by its bitmap and drop the bitmap's columns. Texts that lose no line stay as they are, null included."""
    cut = F.when(F.col("n_dropped") > 0, kept_text(F.col(text_col), F.col("keep"))).otherwise(F.col(text_col))
    return bitmaps.withColumn(text_col, cut).drop("n_lines", "n_dropped", "keep")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the hash of the remaining text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.when(F.col("n_dropped") > 0, kept_text(F.col("text"), F.col("keep"))).otherwise(F.coalesce("text", F.lit("")))
    return line_bitmaps(docs).select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), F.sha2(text, 256).alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
  SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.keeper AS dropped FROM keyed k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
