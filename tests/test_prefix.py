"""Ordered prefix sums keep large groups spread over tasks."""

import re

from churnscope.functions.prefix import ordered_prefix


def test_a_large_group_is_not_sorted_in_one_task(spark, capsys):
    session = spark.newSession()
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(name, "-1")  # as for tables that Spark takes to be large
    rows = session.range(4000).selectExpr("'all' AS g", "CAST(id AS DOUBLE) AS x", "1 AS one")
    placed = ordered_prefix(rows, ["g"], ["x"], ["one"], rows_per_range=200)
    placed.explain()
    joins = re.findall(r"SortMergeJoin \[([^]]*)\]", capsys.readouterr().out)
    assert joins and all("_range" in keys for keys in joins)  # rows never meet by group alone
    assert placed.where("one_through = x + 1").count() == 4000
