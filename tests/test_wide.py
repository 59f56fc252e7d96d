"""Encodings and correlations whose cost must not grow with the levels or the nulls."""

import numpy as np
import pandas as pd
import pytest

from churnscope.operators import clean
from churnscope.operators.profile import spearman_matrix
from churnscope.operators.wide import SparseOneHotEncoder, SparseOneHotModel


def test_sparse_one_hot_after_reload(spark, tmp_path):
    schema = "id int, shop string, `pay by` string, empty string"
    seen = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", None), (3, None, "X", None), (3, None, "X", None)], schema)
    SparseOneHotEncoder(["shop", "pay by", "empty"], str(tmp_path / "levels")).fit(seen).save(str(tmp_path / "model"))
    model = SparseOneHotModel.load(str(tmp_path / "model"))
    later = spark.createDataFrame([(1, "a", "X", "new"), (2, "b", "x", None), (3, "c", None, None), (3, "c", None, None)], schema)
    out = model.transform(later)
    assert out.columns == later.columns
    rows = out.orderBy("id").collect()
    assert len(rows) == 4 and [len(rows[0][c]) for c in seen.columns[1:]] == [2, 2, 1]
    a, b = rows[0], rows[1]
    assert sorted([a["shop"].indices[0], b["shop"].indices[0]]) == [0, 1] == sorted([a["pay by"].indices[0], b["pay by"].indices[0]])
    assert all(r[c].numNonzeros() == 0 for r in rows[2:] for c in seen.columns[1:]) and a["empty"].numNonzeros() == 0


def test_a_million_levels(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr("id", "concat('level ', id) AS name")
    with pytest.raises(ValueError, match="SparseOneHotEncoder"):
        clean.OneHotEncoder(["name"]).fit(df)
    out = SparseOneHotEncoder(["name"], str(tmp_path / "levels")).fit(df).transform(df)
    first = out.where("id < 3").collect()
    assert all(len(r["name"]) == 1_000_000 and r["name"].numNonzeros() == 1 for r in first)
    assert len({r["name"].indices[0] for r in first}) == 3


def test_rank_correlation_with_nulls_ties_and_constants(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"a": rng.integers(0, 5, 400) * 1.0, "b": rng.normal(size=400), "c": rng.integers(0, 3, 400) * 1.0, "same": 1.0})
    table["d"] = table["a"] + table["b"]
    table["rare"] = np.where(np.arange(400) == 7, 1.0, np.nan)
    for c in "abd":
        table.loc[rng.random(400) < 0.3, c] = np.nan
    found = {(r["col_a"], r["col_b"]): r for r in spearman_matrix(spark.createDataFrame(table), list(table.columns)).collect()}
    assert len(found) == 36
    for (x, y), row in found.items():
        both = pd.DataFrame({"x": table[x], "y": table[y]}).dropna()
        ranks = both.rank()
        assert row["n"] == len(both)
        if len(both) < 2 or ranks["x"].nunique() < 2 or ranks["y"].nunique() < 2:
            assert row["rho"] is None
        else:
            assert row["rho"] == pytest.approx(ranks["x"].corr(ranks["y"]), abs=1e-12)


def test_rank_correlation_of_an_empty_table(spark):
    rows = spearman_matrix(spark.createDataFrame([], "a double, b int"), ["a", "b"]).collect()
    assert len(rows) == 4 and all(r["rho"] is None and r["n"] == 0 for r in rows)


def test_only_frequent_values_have_their_ranks_broadcast(spark, capsys):
    rows = spark.range(5000).selectExpr("id", "id % 3 AS few")
    spearman_matrix(rows, ["id", "few"]).explain()
    assert "SortMergeJoin [c#" in capsys.readouterr().out
