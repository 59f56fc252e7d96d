"""Profiling, cleaning, selection and error analysis against pandas, on the smallest given tables with all their nulls and repeats."""

import numpy as np
import pandas as pd
import pytest

from churnscope.plans import customers as CU
from churnscope.plans import presets as PR
from churnscope.plans import selection as SE

NUMERIC = PR.NUMERIC_FEATURES


@pytest.fixture(scope="module")
def table(sf0001):
    return pd.read_parquet(f"{sf0001}/customer_profiles.parquet")


@pytest.fixture(scope="module")
def predictions(sf0001):
    """Each scored test row once, with its class, error and confidence."""
    runs = pd.read_parquet(f"{sf0001}/model_runs.parquet")[["run_id", "threshold"]]
    scores = pd.read_parquet(f"{sf0001}/model_scores.parquet").drop_duplicates(["run_id", "customer_id"])
    rows = scores[(scores["split"] == "test") & scores["score"].notna()].merge(runs, on="run_id")
    rows["prediction"] = (rows["score"] >= rows["threshold"]).astype(int)
    rows["is_error"] = rows["prediction"] != rows["label"]
    rows["confidence"] = np.maximum(rows["score"], 1 - rows["score"])
    return rows


@pytest.fixture(scope="module")
def profiled(predictions, table):
    return predictions.merge(table.drop_duplicates().rename(columns={"CustomerID": "customer_id"}), on="customer_id")


def by(df, *keys):
    rows = [r.asDict() for r in df.collect()]
    out = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
    assert len(out) == len(rows)
    return out


def fences(column):
    q1, q3 = column.quantile([0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q1, q3, q3 + 1.5 * (q3 - q1)


def same(got, expected):
    """Equal numbers, null for NaN."""
    return (got is None and pd.isna(expected)) or got == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_ranges_and_categories(spark, sf0001, table):
    ranges = by(CU.numeric_ranges(spark, sf0001), "column_name")
    assert set(ranges) == {"CustomerID", "Churn", *NUMERIC}
    assert all(same(r["min"], table[c].min()) and same(r["max"], table[c].max()) for c, r in ranges.items())
    for c, r in by(CU.category_cardinality(spark, sf0001), "column_name").items():
        assert r["distinct"] == table[c].nunique() and r["examples"] == sorted(table[c].dropna().unique())[:3]


def test_data_profile(spark, sf0001, table):
    for c, r in by(CU.data_profile(spark, sf0001), "column_name").items():
        assert r["rows"] == len(table) and r["duplicate_rows"] == table.duplicated().sum()
        assert {table[c].notna().sum(), table[c].isna().sum()} <= set(r.values())


def test_boxes_and_outliers(spark, sf0001, table):
    boxes, outliers = by(CU.box_stats(spark, sf0001), "column_name"), by(CU.outlier_summary(spark, sf0001), "column_name")
    for c in NUMERIC:
        low, q1, q3, high = fences(table[c])
        inside = table[c][table[c].between(low, high)]
        n = int(table[c].notna().sum() - len(inside))
        assert [boxes[c][k] for k in ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")] == pytest.approx([q1, table[c].median(), q3, inside.min(), inside.max(), n])
        assert [outliers[c][k] for k in ("q1", "q3", "lower_fence", "upper_fence", "outliers")] == pytest.approx([q1, q3, low, high, n])


def test_spearman_matrix(spark, sf0001, table):
    found = by(CU.spearman_matrix(spark, sf0001), "col_a", "col_b")
    for (a, b), r in found.items():
        both = table[[a, b]].dropna() if a != b else table[[a]].dropna()
        assert r["n"] == len(both)
        if a != b:
            assert same(r["rho"], both[a].rank().corr(both[b].rank()))


def test_cleaning(spark, sf0001, table):
    dropped = CU.drop_columns(spark, sf0001, ["CustomerID", "no such column"])
    assert dropped.columns == [c for c in table.columns if c != "CustomerID"] and dropped.count() == len(table)
    clipped = CU.iqr_clip(spark, sf0001).toPandas()
    scaled = CU.standard_scale(spark, sf0001).toPandas()
    filled = CU.fill_numeric(spark, sf0001).toPandas()
    order = lambda values: np.sort(np.asarray(values, dtype=float))
    for c in NUMERIC:
        low, _, _, high = fences(table[c])
        assert order(clipped[c]) == pytest.approx(order(table[c].clip(low, high)), nan_ok=True)
        assert order(scaled[c]) == pytest.approx(order((table[c] - table[c].mean()) / (table[c].std(ddof=0) or 1)), nan_ok=True)
    for c in PR.INCOMPLETE:
        assert order(filled[c]) == pytest.approx(order(table[c].fillna(0)))
    flagged = CU.dedupe_and_flag(spark, sf0001).toPandas()
    single = table.drop_duplicates()
    assert len(flagged) == len(single)
    assert all(flagged[f"{c}_missing"].sum() == single[c].isna().sum() for c in PR.INCOMPLETE)


def test_bounds_follow_rows_removed_before(spark, sf0001, table):
    expected = table
    for c in ("WarehouseToHome", "DaySinceLastOrder"):
        expected = expected[expected[c].between(*expected[c].quantile([0.01, 0.99]))]  # missing values go as well
    got = CU.remove_outliers(spark, sf0001).toPandas()
    assert sorted(got["CustomerID"]) == sorted(expected["CustomerID"])


def test_feature_filters(spark, sf0001, table):
    for c, r in by(SE.variance_filter(spark, sf0001), "feature").items():
        assert same(r["variance"], table[c].var(ddof=0)) and r["kept"] == (table[c].var(ddof=0) > 0.01)
    r = table[NUMERIC].corr().abs()
    for c, row in by(SE.correlation_filter(spark, sf0001), "feature").items():
        worst = r.loc[c, NUMERIC[: NUMERIC.index(c)]].max()
        assert same(row["max_abs_r"], worst) and row["kept"] == (not worst > 0.95)


def test_importances_of_linear_runs(spark, sf0001):
    terms = pd.read_parquet(f"{sf0001}/model_terms.parquet")
    terms["term"] = np.where(terms["level"].isna(), terms["feature"], terms["feature"] + "_" + terms["level"].fillna(""))
    terms["importance"] = terms["weight"].abs()
    terms["place"] = terms.groupby("run_id")["importance"].rank(ascending=False)
    ranks = terms.groupby("term")["place"].mean()
    fused = by(SE.importance_rank_fusion(spark, sf0001), "term")
    assert {t: r["avg_rank"] for t, r in fused.items()} == pytest.approx(ranks.to_dict())
    order = sorted(ranks.index, key=lambda t: (ranks[t], t))
    top = by(SE.top_k_features(spark, sf0001, k=7), "position")
    assert [top[i + 1]["term"] for i in range(7)] == order[:7]
    chosen = terms[terms["importance"] >= 0.001].groupby("term")["run_id"].nunique().reindex(ranks.index, fill_value=0)
    for t, r in by(SE.selection_sets(spark, sf0001), "term").items():
        assert (r["n_selected"], r["in_union"], r["in_intersection"]) == (chosen[t], chosen[t] > 0, chosen[t] == terms["run_id"].nunique())
    for (run, rank), r in by(SE.model_importance(spark, sf0001), "run_id", "rank").items():
        larger = terms[(terms["run_id"] == run) & (terms["importance"] > r["importance"])]
        assert len(larger) < rank


def test_cleaning_audit(spark, sf0001, table):
    audit = by(CU.transform_audit(spark, sf0001), "column")
    filled = table.assign(CouponUsed=table["CouponUsed"].fillna(0), HourSpendOnApp=table["HourSpendOnApp"].fillna(table["HourSpendOnApp"].mean()))
    kept = filled[filled["WarehouseToHome"] <= 36]
    for column, row in audit.items():
        before = table if row["step_no"] <= 2 else filled if row["step_no"] == 3 else kept
        after = kept if row["step_no"] >= 3 else filled
        assert (row["rows_before"], row["rows_after"]) == (len(before), len(after))
        assert row["nulls_before"] == before[column].isna().sum() and row["nulls_after"] == 0
    assert audit["Tenure"]["value"] == kept["Tenure"].median()
    assert audit["OrderCount"]["value"] == pytest.approx(kept["OrderCount"].mean())
