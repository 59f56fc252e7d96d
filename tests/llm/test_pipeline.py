"""Each stage of the corpus pipeline on a small table made up for the test."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from churnscope.llm.packing import LENGTH
from churnscope.sources.tables import read_table

LINE = "This made-up line of well over forty characters stands in many of the documents."


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """Given documents, one more copy of a document, one benchmark text, and six documents with a common line."""
    rows = read_table(spark, sf0001, "documents")
    passage = read_table(spark, sf0001, "benchmark").where("length(text) > 200").first()["text"]
    own = rows.where("length(text) > 400").orderBy("doc_id").first()["text"]
    extra = [(900_001, own), (900_002, own), (900_003, passage), *[(900_010 + i, f"{LINE}\nnumber {i} " + f"w{i} " * 30) for i in range(6)]]
    added = spark.createDataFrame(extra, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("made up"), "n_chars": F.length("text")})
    return rows.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema.fields]))


def test_every_stage_takes_effect(spark, docs, sf0001):
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}
    for name in ("toxicity", "line dedup", "near duplicates", "decontamination"):
        assert stages[name](spark, docs, sf0001).columns == docs.columns
    mild = stages["toxicity"](spark, docs, sf0001)
    marked = read_table(spark, sf0001, "labels").where("toxic = 1").join(docs, "doc_id", "left_semi")
    assert len(ids(marked) - ids(mild)) > len(ids(marked)) / 2 and len(ids(mild)) > 0.7 * len(ids(docs))
    cut = stages["line dedup"](spark, docs, sf0001)
    assert ids(cut) == ids(docs) and cut.where(F.contains("text", F.lit(LINE))).count() == 1
    single = ids(stages["near duplicates"](spark, docs, sf0001))
    assert not single & {900_001, 900_002} and {900_010, 900_015} <= single
    clean = ids(stages["decontamination"](spark, docs, sf0001))
    assert 900_003 not in clean and {900_010, 900_015} <= clean
    packed = stages["packing"](spark, docs, sf0001)
    assert ids(packed) == ids(docs) and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= LENGTH
