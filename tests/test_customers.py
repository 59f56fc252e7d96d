import pytest
from pyspark.sql import functions as F

from churnscope.functions.stats import exact_quantiles, long_values
from churnscope.operators import clean as C
from churnscope.operators import features as FE
from churnscope.operators import profile as P
from churnscope.operators import split as SP
from churnscope.plans import customers as CU
from churnscope.plans import selection as SE
from tests.oracle import assert_same


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_median_and_mode(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0])
    assert C.fill_values(df, ["x"], "median")["x"] == pytest.approx(2.5)
    df = one_col(spark, [3.0, 3.0, 1.0, 1.0, 2.0])
    assert C.fill_values(df, ["x"], "mode")["x"] == 1.0


@pytest.mark.parametrize("rows_per_range", [500_000, 2])
def test_quantiles_in_one_and_in_many_ranges(spark, rows_per_range):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    r = exact_quantiles(long_values(df, ["x"]), ["column_name"], {"q1": 0.25, "q3": 0.75, "p1": 0.01, "p99": 0.99},
                        rows_per_range=rows_per_range).first()
    assert (r["q1"], r["q3"]) == (2.0, 4.0)
    assert r["p1"] == pytest.approx(1.04)
    assert r["p99"] == pytest.approx(96.16)


def test_cap_keeps_nulls(spark):
    df = one_col(spark, [1.0, None, 9.0])
    out = C.OutlierCapper(bounds={"x": {"lower": 2.0, "upper": 5.0}}).fit(df).transform(df)
    assert sorted([r[0] for r in out.collect()], key=lambda v: (v is None, v)) == [2.0, 5.0, None]


def test_duplicate_rows_nulls_equal(spark):
    df = one_col(spark, [1, 1, 1, None, None], dtype="int")
    got = sorted([r[0] for r in P.duplicate_rows(df).collect()], key=lambda v: (v is None, v))
    assert got == [1, 1, None]


def test_interaction_skips_nulls(spark):
    df = spark.createDataFrame([(2.0, 3.0), (None, 5.0), (None, None)], "a double, b double")
    out = FE.interaction_features(df, [("ab", ("a", "b"))])
    assert [r["ab"] for r in out.collect()] == [6.0, 5.0, 1.0]


def test_percentile_rank_average_ties(spark):
    df = one_col(spark, [10.0, 20.0, 20.0, 30.0, None])
    out = FE.percentile_ranks(df, ["x"]).collect()
    got = sorted([(r["x"], r["x_percentile_rank"]) for r in out], key=lambda t: (t[0] is None, t[0] or 0))
    assert [g[1] for g in got] == [0.25, 0.625, 0.625, 1.0, None]


def test_group_means(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 7.0), ("c", None)], "k string, v double")
    specs = [FE.GroupStat("m", "k", "v", "mean"), FE.GroupStat("s", "k", "v", "sum"), FE.GroupStat("n", "k", "v", "count")]
    out = FE.attach_group_stats(df, FE.group_stat_tables(df, specs)).collect()
    got = {(r["k"], r["v"]): (r["m"], r["s"], r["n"]) for r in out}
    assert got[("a", 1.0)] == (2.0, 4.0, 2.0)
    assert got[("b", 5.0)] == (5.0, 5.0, 1.0)
    assert got[(None, 7.0)] == (None, None, None)
    assert got[("c", None)] == (None, 0.0, 0.0)


def test_one_hot_drop_first(spark):
    df = one_col(spark, ["COD", "CC", "Cash on Delivery", "Credit Card", None], name="pay", dtype="string")
    out = C.OneHotEncoder(["pay"]).fit(df).transform(df)
    assert out.columns == ["pay_COD", "pay_Cash on Delivery", "pay_Credit Card"]
    assert [sum(r) for r in out.collect()] == [1, 0, 1, 1, 0]


def test_split_counts_and_determinism(spark, sf001):
    a = SE.stratified_split(spark, sf001)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(counts.values())
    import math

    assert counts["test"] == math.ceil(0.2 * n)
    assert counts["validation"] == math.ceil(0.2 * (n - counts["test"]))
    b = SE.stratified_split(spark, sf001)
    b = b.repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_balanced(spark, sf001):
    f = SE.stratified_folds(spark, sf001)
    sizes = f.groupBy("Churn", "fold").count().collect()
    for cls in (0, 1):
        s = [r["count"] for r in sizes if r["Churn"] == cls]
        assert max(s) - min(s) <= 1


def test_sample_exact_size(spark, sf001):
    assert SE.sample_n(spark, sf001).count() == 1000


def test_seeded_positions_hot_row(spark):
    df = spark.createDataFrame([(1, 0)] * 50 + [(2, 1)] * 3, "id int, Churn int")
    out = SP.stratified_folds(df, "Churn", 5, 7)
    sizes = [r["count"] for r in out.where("Churn = 0").groupBy("fold").count().collect()]
    assert sorted(sizes) == [10, 10, 10, 10, 10]


@pytest.mark.parametrize(
    "fn,sql",
    [(CU.churn_by_segment, CU.CHURN_BY_SEGMENT_SQL), (CU.value_tier, CU.VALUE_TIER_SQL), (SE.class_weights, CU.CLASS_WEIGHTS_SQL)],
    ids=["churn_by_segment", "value_tier", "class_weights"],
)
def test_against_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_describe_counts(spark, sf001):
    d = {r["column_name"]: r for r in CU.describe_columns(spark, sf001).collect()}
    assert d["CustomerID"]["count"] > 0 and d["Gender"]["unique"] >= 2
    assert d["Gender"]["mean"] is None and d["Tenure"]["top"] is None


def test_histogram_counts_sum(spark, sf001):
    h = CU.histogram(spark, sf001)
    tot = {r["column_name"]: r["s"] for r in h.groupBy("column_name").agg(F.sum("count").alias("s")).collect()}
    n = {r["column_name"]: r["n"] for r in P.column_stats(CU._customers(spark, sf001), list(tot)).collect()}
    assert tot == n
