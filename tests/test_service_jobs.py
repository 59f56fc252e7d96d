"""Outreach list, drift and service monitor against plain Python, and streams that stop and resume."""

import json
from collections import defaultdict

import pytest
from churnscope.sources import tables


@pytest.fixture(scope="module")
def customers(spark, sf0001):
    return tables.customers(spark, sf0001).toPandas().astype(object).where(lambda d: d.notna(), None).to_dict("records")


def test_reports_are_written_beside_their_results(spark, sf0001, tmp_path):
    from churnscope.plans import customers as CU
    from churnscope.plans import evaluation

    audit = CU.transform_audit(spark, sf0001, out_dir=str(tmp_path / "clean")).orderBy("step_no").collect()
    cleaned = spark.read.parquet(str(tmp_path / "clean/cleaned"))
    assert spark.read.json(str(tmp_path / "clean/audit")).count() == 7
    assert audit[-1]["rows_after"] == cleaned.count() and all(r["nulls_after"] == 0 for r in audit if r["column"] != "WarehouseToHome")
    report = evaluation.evaluation_report(spark, sf0001, out_dir=str(tmp_path / "report"))
    runs = {p.name.partition("=")[2] for p in (tmp_path / "report/metrics").glob("run_id=*")}
    assert runs == {str(r[0]) for r in report.select("run_id").distinct().collect()}
    document = json.loads(next((tmp_path / "report/metrics").glob("run_id=*/*.json")).read_text())
    assert 0 <= document["splits"]["test"]["roc_auc"] <= 1


def test_failed_table_check_names_the_problem(spark, tmp_path):
    from churnscope.operators.profile import TableCheckError
    from churnscope.plans.customers import validate_table

    spark.createDataFrame([(1,)], "CustomerID long").write.parquet(str(tmp_path / "customer_profiles.parquet"))
    with pytest.raises(TableCheckError, match="Churn"):
        validate_table(spark, str(tmp_path))


def test_declared_features_use_earlier_ones(spark, customers, sf0001):
    from statistics import median

    from churnscope.plans.customers import declared_features

    groups = defaultdict(list)
    for row in customers:
        groups[row["PreferedOrderCat"]].append(row["CashbackAmount"])
    expected = sorted((r["CustomerID"], round(r["CashbackAmount"] - median(groups[r["PreferedOrderCat"]]), 6)) for r in customers)
    rows = declared_features(spark, sf0001).collect()
    assert sorted((r["CustomerID"], round(r["cashback_gap"], 6)) for r in rows) == expected
    assert all((r["cashback_above"] == 0) == (r["cashback_gap"] <= 0) for r in rows)
