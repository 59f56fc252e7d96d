import pytest

from churnscope.plans import customers as CU
from tests.oracle import assert_same

CASES = [
    ("lifecycle_stage", CU.LIFECYCLE_STAGE_SQL),
    ("missing_summary", CU.MISSING_SUMMARY_SQL),
    ("filter_rows", CU.FILTER_ROWS_SQL),
    ("risk_flags", CU.RISK_FLAGS_SQL),
    ("column_powers", CU.COLUMN_POWERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, sql):
    assert_same(getattr(CU, name)(spark, sf001), sf001, sql)
