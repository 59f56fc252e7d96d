"""A training corpus from raw documents, in five stages.

Each stage takes what the one before kept, written as Parquet and read again,
so a lost executor costs one stage at most. All but the last return the
columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import decontaminate, line_dedup, ngram_join, packing, toxicity
from churnscope.session import new_output_dir
from churnscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that a classifier, fitted on the labelled ones, finds toxic."""
    model = toxicity.fit_toxicity_on(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the lines that many documents share, but for one copy of each. ``n_chars`` follows the text."""
    cut = line_dedup.apply_bitmaps(line_dedup.line_bitmaps(docs))
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Rows without an id stay."""
    gone = ngram_join.near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold too much benchmark text."""
    return decontaminate.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of fixed length."""
    return packing.pack(packing.token_pieces(docs, with_ids=False))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    out = new_output_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
