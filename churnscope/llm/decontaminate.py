"""Removal of benchmark passages from training documents.

Every window of ``window`` words of a benchmark item is looked for. Any place
where one occurs holds a shorter run of its words, a *seed*, that starts at a
multiple of the stride. So only one hash per stride, without its text, meets
the set of item seeds. The few matches are grouped by document and joined to
the texts once; there, the windows around them are cut out and compared with
those of the items. Seeds and windows of items are broadcast when their
measured size is small, and joined by Spark's own choice otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import ascii_lower
from churnscope.sources.tables import read_table

WINDOW = 13
BROADCAST_WINDOWS = 1_000_000  # about 200 MB of window texts
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_CHARS = "".join(c for c in map(chr, range(128)) if re.match(NOT_WORD, c))


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    inner = F.btrim(ascii_lower(text.cast("string")), F.lit(NOT_WORD_CHARS))
    return F.when(F.char_length(inner) > 0, F.split(inner, NOT_WORD, -1)).otherwise(F.array().cast("array<string>"))


def window_at(words: Column, position: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, F.greatest(position, F.lit(0)) + 1, length), " ")


def stride_of(length: int) -> int:
    """Every window of ``length`` words holds a run of ``length - stride + 1`` words that starts at a multiple of the stride."""
    return (length + 1) // 2


def starts(n: Column, length: int, stride: int = 1) -> Column:
    """Where runs of ``length`` words may start, from 0, in ``n`` words."""
    return F.when(n >= length, F.sequence(F.lit(0), F.greatest(n - length, F.lit(0)), F.lit(stride))).otherwise(F.array().cast("array<int>"))


def seeds(words: str, length: int, stride: int) -> Column:
    size = length - stride_of(length) + 1
    return F.transform(
        starts(F.size(words), size, stride),
        lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i + 1, size)).alias("seed")),
    )


def windows_around(words: Column, seed: Column) -> Column:
    """The windows that hold a seed, as ``start``, ``length`` and text (``tried``)."""
    start, length = seed["start"], seed["length"]
    first = F.greatest(start - F.floor((length + 1) / 2).cast("int") + 1, F.lit(0))
    last = F.least(start, F.size(words) - length)
    around = F.when(last >= first, F.sequence(first, F.greatest(first, last))).otherwise(F.array().cast("array<int>"))
    return F.transform(around, lambda i: F.struct(i.alias("start"), length.alias("length"), window_at(words, i, length).alias("tried")))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``spans`` (sorted runs of hit words, as ``start`` and ``length``) and ``items``.

    A word is hit if it lies inside any occurrence of a window of an item. An
    item of fewer words than ``window`` is one window. A document without
    words, or null, has no spans. ``id_col`` names one document; rows that
    repeat it are merged. An item without words matches nothing, and so does
    one without an id.
    """
    items = benchmark.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item"), words_of(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).withColumn("window", F.least(F.size("item_words"), F.lit(window))).checkpoint()
    lengths = sorted(r["window"] for r in items.select("window").distinct().collect())  # ``window`` of them at most
    place = F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("window")))
    passages = items.select("item", "item_words", "window", place.alias("place"))
    passages = passages.groupBy(window_at(F.col("item_words"), F.col("place"), F.col("window")).alias("passage"), "window").agg(F.collect_set("item").alias("items"))
    none = F.array().cast("array<struct<start:int,length:int,seed:bigint>>")
    of_length = F.concat(none, *(F.when(F.col("window") == k, seeds("item_words", k, 1)).otherwise(none) for k in lengths))
    known = items.select(F.inline(of_length)).select(F.col("length").alias("window"), F.col("seed").alias("known")).distinct()
    if (items.agg(F.sum(F.size("item_words"))).first()[0] or 0) <= BROADCAST_WINDOWS:
        passages, known = F.broadcast(passages), F.broadcast(known)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))
    words = texts.select("id", "version", words_of(F.col("text")).alias("words"))
    # Start -1 stands for the document itself and has its number of words as length, so documents without a match keep their row.
    itself = F.array(F.struct(F.lit(-1).alias("start"), F.size("words").alias("length"), F.col("version").alias("seed")))
    places = words.select("id", "version", F.inline(F.concat(itself, *(seeds("words", k, stride_of(k)) for k in lengths))))
    near = places.join(known, (F.col("seed") == F.col("known")) & (F.col("length") == F.col("window")), "left").where("start < 0 or known is not null")
    matched = near.groupBy("id", "version").agg(
        F.max(F.when(F.col("start") < 0, F.col("length"))).alias("n_words"),
        F.collect_set(F.when(F.col("start") >= 0, F.struct("start", "length"))).alias("near"),
    ).checkpoint()

    some = matched.where(F.size("near") > 0).toDF("_id", "_version", "_n_words", "near")
    again = texts.join(some, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))).select("id", "near", words_of(F.col("text")).alias("words"))
    tried = again.select("id", F.inline(F.flatten(F.transform("near", lambda seed: windows_around(F.col("words"), seed)))))
    hits = tried.join(passages, (F.col("tried") == F.col("passage")) & (F.col("length") == F.col("window"))).select("id", F.struct("start", "length").alias("hit"), "items")
    found = matched.select("id", "n_words").unionByName(hits, allowMissingColumns=True).groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return found.select("id", "n_words", merged("hits").alias("spans"), "items").withColumnRenamed("id", id_col)


def merged(hits: str) -> Column:
    """Overlapping hits, sorted by start, as runs that don't overlap: each hit adds what lies beyond those before it."""
    end = lambda r: r["start"] + r["length"]
    seen = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("runs")),
        lambda acc, r: F.struct(
            F.greatest(acc["end"], end(r)).alias("end"),
            F.when(end(r) <= acc["end"], acc["runs"])
            .otherwise(F.concat(acc["runs"], F.array(F.struct(F.greatest(acc["end"], r["start"]).alias("start"), (end(r) - F.greatest(acc["end"], r["start"])).alias("length")))))
            .alias("runs"),
        ),
    )
    return seen["runs"]


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, r: total + r["length"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty is hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that aren't contaminated, unchanged. Rows without an id stay."""
    spans = contaminated_spans(docs, benchmark, id_col, text_col)
    bad = spans.where(is_contaminated(hit_words(F.col("spans")), F.col("n_words"))).select(id_col)
    return docs.join(bad, id_col, "left_anti").select(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with hit words blanked out: the text becomes its remaining words. Texts without a hit stay as they are."""
    spans = contaminated_spans(docs, benchmark, id_col, text_col).where(F.size("spans") > 0).select(F.col(id_col).alias("_id"), "spans")
    words = words_of(F.col(text_col))
    clean = F.filter(words, lambda w, i: ~F.exists("spans", lambda r: (i >= r["start"]) & (i < r["start"] + r["length"])))
    joined = docs.drop("spans").join(spans, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("_id").isNull(), F.col(text_col)).otherwise(F.array_join(clean, " "))).drop("_id", "spans")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contaminated_spans(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    out = found.select("doc_id", F.col("n_words").cast("long"), hit_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
    return out.withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))
