"""Reports and transformations over the raw customer table.

Each function reads ``customer_profiles`` from a data folder and returns the
result as a lazy DataFrame. NaN in the raw export is read as missing unless a
report needs the raw values (duplicate detection compares NaN with NaN).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_double, flag, q
from churnscope.operators import clean as C
from churnscope.operators import features as FE
from churnscope.operators import profile as P
from churnscope.operators import wide as W
from churnscope.plans import presets as PR
from churnscope.session import new_output_dir
from churnscope.sources import tables
from churnscope.sources.files import written

ID = PR.ID


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.customers(spark, data_dir)


def _fitted(estimator, df: DataFrame, name: str, model_dir: str | None):
    """Fit a stage and save it, so that later batches get the same values."""
    model = estimator.fit(df)
    model.write().overwrite().save(model_dir or new_output_dir(df.sparkSession, f"fitted/{name}"))
    return model


def _with_id(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(q(ID), *[q(c) for c in cols])


# ---------------------------------------------------------------- segment report


def churn_by_segment(spark: SparkSession, data_dir: str, segment: str = "PreferedOrderCat") -> DataFrame:
    """Customers, churners, churn rate and mean median-filled tenure per segment value."""
    df = _customers(spark, data_dir)
    filled = C.Imputer(["Tenure"], strategy="median").fit(df).transform(df)
    return filled.groupBy(q(segment)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("Churn") == 1, F.lit(1))).alias("churners"),
        F.avg((F.col("Churn") == 1).cast("double")).alias("churn_rate"),
        F.avg("Tenure").alias("mean_tenure"),
    )


# ---------------------------------------------------------------- profiling


def validate_table(spark: SparkSession, data_dir: str, required=(ID, PR.LABEL)) -> DataFrame:
    """The result of the check; a table that fails it raises ``TableCheckError``."""
    df = P.require_valid(tables.customers(spark, data_dir, raw=True), list(required))
    return P.validation_report(df, list(required))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.data_profile(tables.customers(spark, data_dir, raw=True))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_columns(_customers(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_ranges(_customers(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_cardinality(_customers(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_summary(tables.customers(spark, data_dir, raw=True))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(tables.customers(spark, data_dir, raw=True))


def iqr_outliers(spark: SparkSession, data_dir: str, column: str = "WarehouseToHome") -> DataFrame:
    return P.iqr_outliers(_customers(spark, data_dir), column, ID)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.outlier_summary(_customers(spark, data_dir), PR.NUMERIC_FEATURES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats(_customers(spark, data_dir), PR.NUMERIC_FEATURES)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(_customers(spark, data_dir), PR.NUMERIC_FEATURES)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.density_curve(_customers(spark, data_dir), PR.NUMERIC_FEATURES)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir)
    from churnscope.functions.columns import numeric_columns

    return P.spearman_matrix(df, numeric_columns(df))


# ---------------------------------------------------------------- cleaning


def drop_columns(spark: SparkSession, data_dir: str, names=(ID,)) -> DataFrame:
    return C.drop_columns(tables.customers(spark, data_dir, raw=True), list(names))


def impute(spark: SparkSession, data_dir: str, strategy: str = "median", model_dir: str | None = None) -> DataFrame:
    df = _customers(spark, data_dir)
    model = _fitted(C.Imputer(PR.INCOMPLETE, strategy=strategy), df, "impute", model_dir)
    return _with_id(model.transform(df), PR.INCOMPLETE)


def cap_outliers(spark: SparkSession, data_dir: str, bounds=None) -> DataFrame:
    df = _customers(spark, data_dir)
    bounds = PR.CAP_BOUNDS if bounds is None else bounds
    model = C.OutlierCapper(bounds=bounds).fit(df)
    return _with_id(model.transform(df), list(bounds))


def remove_outliers(spark: SparkSession, data_dir: str,
                    columns=(("WarehouseToHome", None, None), ("DaySinceLastOrder", None, None))) -> DataFrame:
    df = _customers(spark, data_dir)
    return _with_id(C.remove_outliers(df, list(columns)), ["WarehouseToHome", "DaySinceLastOrder"])


def filter_rows(spark: SparkSession, data_dir: str, predicate: str = "WarehouseToHome <= 36") -> DataFrame:
    df = _customers(spark, data_dir)
    return _with_id(C.filter_rows(df, predicate), ["WarehouseToHome", "Churn"])


def standard_scale(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    df = _customers(spark, data_dir)
    model = _fitted(C.StandardScaler(PR.NUMERIC_FEATURES), df, "standard_scale", model_dir)
    return _with_id(model.transform(df), PR.NUMERIC_FEATURES)


def robust_scale(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    df = _customers(spark, data_dir)
    model = _fitted(C.RobustScaler(PR.NUMERIC_FEATURES), df, "robust_scale", model_dir)
    return _with_id(model.transform(df), PR.NUMERIC_FEATURES)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir)
    return _with_id(C.IqrClipper(PR.NUMERIC_FEATURES).fit(df).transform(df), PR.NUMERIC_FEATURES)


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    report, _ = C.drop_sparse_columns(tables.customers(spark, data_dir, raw=True), threshold)
    return report


def limit_categories(spark: SparkSession, data_dir: str, max_levels: int = 10) -> DataFrame:
    return C.level_table(_customers(spark, data_dir), PR.TEXT_FEATURES, max_levels)


def one_hot(spark: SparkSession, data_dir: str, drop_first: bool = True) -> DataFrame:
    """Customers with every text column replaced by its 0/1 level columns."""
    df = _customers(spark, data_dir)
    return C.OneHotEncoder(PR.TEXT_FEATURES, drop_first=drop_first).fit(df).transform(df)


def sparse_one_hot(spark: SparkSession, data_dir: str, levels_dir: str | None = None) -> DataFrame:
    """Customers with every text column as a sparse vector of its levels; the levels are kept as a table."""
    df = _customers(spark, data_dir)
    encoder = W.SparseOneHotEncoder(PR.TEXT_FEATURES, levels_dir or new_output_dir(spark, "levels"))
    return _with_id(encoder.fit(df).transform(df), PR.TEXT_FEATURES)


def dedupe_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.customers(spark, data_dir, raw=True).distinct()
    flagged = C.missing_flags(df, PR.INCOMPLETE)
    return flagged.select(q(ID), q(PR.LABEL), *[f"{c}_missing" for c in PR.INCOMPLETE])


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.fill_numeric_zero(tables.customers(spark, data_dir, raw=True))
    return _with_id(df, PR.INCOMPLETE)


def typed_preprocessing(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Numeric mean fill, robust scaling and degree expansion; text mode fill and full one-hot."""
    from churnscope.operators.train import typed_preprocessor

    df = _customers(spark, data_dir)
    pipe = typed_preprocessor(PR.NUMERIC_FEATURES, PR.TEXT_FEATURES, degree=degree)
    return pipe.fit(df).transform(df)


# ---------------------------------------------------------------- notebook cleaning recipe


AUDIT_SCHEMA = "step_no int, column string, rows_before bigint, rows_after bigint, nulls_before bigint, nulls_after bigint, value double"
RECIPE_COLUMNS = ["CouponUsed", "HourSpendOnApp", "WarehouseToHome", "Tenure", "DaySinceLastOrder", "OrderAmountHikeFromlastYear", "OrderCount"]


def _recipe_counts(states: Sequence[DataFrame]) -> list[dict]:
    """Per state of the table its rows and the nulls of each column of the recipe, all counted in one job."""
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(q(c).isNull()).alias(c) for c in RECIPE_COLUMNS]]
    counted = [t.agg(F.lit(i).alias("at"), *counts) for i, t in enumerate(states)]
    return [r.asDict() for r in sorted(reduce(DataFrame.unionByName, counted).collect(), key=lambda r: r["at"])]


def run_clean_recipe(df: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply the notebook recipe in order; write and return the cleaned rows and the audit of its steps.

    Statistics use the rows present at their step: the mean of app hours is
    taken before the distance filter, the later medians and means after it.
    Every count in the audit is measured on the rows that enter or leave the
    step. They are aggregates of their own, not observed metrics: once a session
    has observed any, Spark can't send models with a training summary to tasks.
    """

    def fill(rows: DataFrame, values: dict) -> DataFrame:
        return rows.withColumns({c: F.coalesce(clean_double(q(c)), F.lit(v).cast("double")) for c, v in values.items()})

    app_mean = C.fill_values(df, ["HourSpendOnApp"], "mean")["HourSpendOnApp"]
    first = {"CouponUsed": 0.0, "HourSpendOnApp": app_mean}
    near = q("WarehouseToHome") <= 36.0
    filled = fill(df, first)
    kept = C.filter_rows(filled, near)
    second = C.fill_values(kept, ["Tenure", "DaySinceLastOrder"], "median") | C.fill_values(
        kept, ["OrderAmountHikeFromlastYear", "OrderCount"], "mean"
    )
    cleaned = written(fill(kept, second), f"{out_dir}/cleaned")
    at = _recipe_counts([df, filled, kept, cleaned])
    values = {**first, "WarehouseToHome": 36.0, **second}
    steps = []
    for i, c in enumerate(RECIPE_COLUMNS):
        before, after = at[min(max(i - 1, 0), 2)], at[min(max(i, 1), 3)]
        steps.append((i + 1, c, before["rows"], after["rows"], before[c], after[c], values[c]))
    audit = df.sparkSession.createDataFrame(steps, AUDIT_SCHEMA)
    audit.coalesce(1).write.mode("overwrite").json(f"{out_dir}/audit")
    return cleaned, audit


def clean_recipe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned customers; the table and its audit are written side by side."""
    cleaned, _ = run_clean_recipe(_customers(spark, data_dir), out_dir or new_output_dir(spark, "clean_recipe"))
    return cleaned.select(q(ID), q(PR.LABEL), *[q(c) for c in RECIPE_COLUMNS])


def transform_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each step of the cleaning recipe changed."""
    return run_clean_recipe(_customers(spark, data_dir), out_dir or new_output_dir(spark, "clean_recipe"))[1]


# ---------------------------------------------------------------- features


def ratio_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.arithmetic_features(_customers(spark, data_dir), PR.ARITHMETIC)
    return _with_id(df, [s.name for s in PR.ARITHMETIC])


def group_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir)
    out = FE.attach_group_stats(df, FE.group_stat_tables(df, PR.GROUP_MEANS))
    return _with_id(out, [s.name for s in PR.GROUP_MEANS])


def declared_features(spark: SparkSession, data_dir: str, declared=PR.DECLARED) -> DataFrame:
    """Features built from a list of declarations, in order; later ones may use earlier ones."""
    return _with_id(FE.declared_features(_customers(spark, data_dir), declared), [d.name for d in declared])


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.interaction_features(_customers(spark, data_dir), PR.INTERACTIONS)
    return _with_id(df, [n for n, _ in PR.INTERACTIONS])


def lifecycle_expr():
    tenure, orders, recency = F.col("Tenure"), F.col("OrderCount"), F.col("DaySinceLastOrder")
    return FE.first_match(
        [
            (tenure < 3, 1),
            ((tenure >= 3) & (tenure < 12) & (orders < 10), 2),
            ((tenure >= 12) & (orders >= 10) & (recency < 30), 3),
            ((recency >= 30) & (recency < 60), 4),
            (recency >= 60, 5),
        ],
        6,
    )


def value_tier_expr():
    orders, cashback = F.col("OrderCount"), F.col("CashbackAmount")
    return FE.first_match([((orders >= 20) & (cashback >= 200), 3), ((orders >= 10) & (cashback >= 100), 2)], 1)


def risk_flag_exprs() -> dict:
    orders = F.col("OrderCount")
    denom = F.when(orders == 0, F.lit(1.0)).otherwise(orders)
    unresolved = (F.col("Complain") > 0) & (F.col("SatisfactionScore") < 3)
    dormant = F.col("DaySinceLastOrder") > 30
    return {
        "price_sensitivity_flag": flag(F.try_divide(F.col("CouponUsed"), denom) > 0.7),
        "multi_device_user_flag": flag(F.col("NumberOfDeviceRegistered") > 1),
        "complaint_unresolved_flag": flag(unresolved),
        "dormant_customer_flag": flag(dormant),
        "at_risk_flag": flag(unresolved & dormant),
    }


def lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir).select(q(ID), lifecycle_expr().cast("int").alias("customer_lifecycle_stage"))


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir).select(q(ID), value_tier_expr().cast("int").alias("value_tier"))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    exprs = risk_flag_exprs()
    return _customers(spark, data_dir).select(q(ID), *[e.cast("int").alias(n) for n, e in exprs.items()])


def behaviour_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    df = _customers(spark, data_dir)
    model = _fitted(FE.MinMaxScores(PR.BEHAVIOUR_SCORES), df, "behaviour_scores", model_dir)
    return _with_id(model.transform(df), list(PR.BEHAVIOUR_SCORES))


def column_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.column_powers(_customers(spark, data_dir), PR.POWERS)
    return _with_id(df, [f"{c}_power_{d}" for c, ds in PR.POWERS for d in ds])


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.percentile_ranks(_customers(spark, data_dir), PR.PERCENTILE_RANK_COLUMNS)
    return _with_id(df, [f"{c}_percentile_rank" for c in PR.PERCENTILE_RANK_COLUMNS])


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir)
    out = FE.ZScores(PR.ZSCORE_COLUMNS).fit(df).transform(df)
    return _with_id(out, [f"{c}_zscore" for c in PR.ZSCORE_COLUMNS])


def labelled_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir)
    return df.select(q(ID), *[FE.labelled_bins(q(c), edges, labels).alias(name) for name, c, edges, labels in PR.LABELLED_BINS])


# ---------------------------------------------------------------- cross-check SQL
# Independent statements of some customer reports, for checking against another
# engine over the same tables (views named as tables; NaN counts as missing).

CHURN_BY_SEGMENT_SQL = """
WITH c AS (SELECT *, CASE WHEN isnan(Tenure) THEN NULL ELSE Tenure END AS t FROM customer_profiles),
m AS (SELECT quantile_cont(t, 0.5) AS med FROM c)
SELECT PreferedOrderCat, count(*) AS customers, count(*) FILTER (WHERE Churn = 1) AS churners,
  avg(CASE WHEN Churn = 1 THEN 1.0 ELSE 0.0 END) AS churn_rate, avg(coalesce(t, m.med)) AS mean_tenure
FROM c, m GROUP BY PreferedOrderCat"""

VALUE_TIER_SQL = """
SELECT CustomerID, CASE WHEN OrderCount >= 20 AND CashbackAmount >= 200 THEN 3
  WHEN OrderCount >= 10 AND CashbackAmount >= 100 THEN 2 ELSE 1 END::INTEGER AS value_tier
FROM (SELECT CustomerID, CASE WHEN isnan(OrderCount) THEN NULL ELSE OrderCount END AS OrderCount, CashbackAmount
      FROM customer_profiles)"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT Churn, count(*) AS rows FROM customer_profiles GROUP BY Churn)
SELECT Churn, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""

LIFECYCLE_STAGE_SQL = """
WITH c AS (SELECT CustomerID,
  CASE WHEN isnan(Tenure) THEN NULL ELSE Tenure END AS t,
  CASE WHEN isnan(OrderCount) THEN NULL ELSE OrderCount END AS o,
  CASE WHEN isnan(DaySinceLastOrder) THEN NULL ELSE DaySinceLastOrder END AS r FROM customer_profiles)
SELECT CustomerID, CASE
  WHEN coalesce(t < 3, false) THEN 1
  WHEN coalesce(t >= 3 AND t < 12 AND o < 10, false) THEN 2
  WHEN coalesce(t >= 12 AND o >= 10 AND r < 30, false) THEN 3
  WHEN coalesce(r >= 30 AND r < 60, false) THEN 4
  WHEN coalesce(r >= 60, false) THEN 5 ELSE 6 END::INTEGER AS customer_lifecycle_stage
FROM c"""

MISSING_SUMMARY_SQL = """
WITH u AS (UNPIVOT (SELECT
  count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID, count(*) FILTER (WHERE Churn IS NULL) AS Churn,
  count(*) FILTER (WHERE Tenure IS NULL OR isnan(Tenure)) AS Tenure,
  count(*) FILTER (WHERE PreferredLoginDevice IS NULL) AS PreferredLoginDevice, count(*) FILTER (WHERE CityTier IS NULL) AS CityTier,
  count(*) FILTER (WHERE WarehouseToHome IS NULL OR isnan(WarehouseToHome)) AS WarehouseToHome,
  count(*) FILTER (WHERE PreferredPaymentMode IS NULL) AS PreferredPaymentMode, count(*) FILTER (WHERE Gender IS NULL) AS Gender,
  count(*) FILTER (WHERE HourSpendOnApp IS NULL OR isnan(HourSpendOnApp)) AS HourSpendOnApp,
  count(*) FILTER (WHERE NumberOfDeviceRegistered IS NULL) AS NumberOfDeviceRegistered,
  count(*) FILTER (WHERE PreferedOrderCat IS NULL) AS PreferedOrderCat, count(*) FILTER (WHERE SatisfactionScore IS NULL) AS SatisfactionScore,
  count(*) FILTER (WHERE MaritalStatus IS NULL) AS MaritalStatus, count(*) FILTER (WHERE NumberOfAddress IS NULL) AS NumberOfAddress,
  count(*) FILTER (WHERE Complain IS NULL) AS Complain,
  count(*) FILTER (WHERE OrderAmountHikeFromlastYear IS NULL OR isnan(OrderAmountHikeFromlastYear)) AS OrderAmountHikeFromlastYear,
  count(*) FILTER (WHERE CouponUsed IS NULL OR isnan(CouponUsed)) AS CouponUsed,
  count(*) FILTER (WHERE OrderCount IS NULL OR isnan(OrderCount)) AS OrderCount,
  count(*) FILTER (WHERE DaySinceLastOrder IS NULL OR isnan(DaySinceLastOrder)) AS DaySinceLastOrder,
  count(*) FILTER (WHERE CashbackAmount IS NULL OR isnan(CashbackAmount)) AS CashbackAmount
  FROM customer_profiles) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, missing, round(100.0 * missing / (SELECT count(*) FROM customer_profiles), 2) AS percent
FROM u WHERE missing > 0"""

FILTER_ROWS_SQL = """
SELECT CustomerID, WarehouseToHome, Churn FROM customer_profiles
WHERE WarehouseToHome <= 36 AND NOT isnan(WarehouseToHome)"""

RISK_FLAGS_SQL = """
WITH c AS (SELECT CustomerID, Complain, SatisfactionScore, NumberOfDeviceRegistered,
  CASE WHEN isnan(CouponUsed) THEN NULL ELSE CouponUsed END AS cu,
  CASE WHEN isnan(OrderCount) THEN NULL ELSE OrderCount END AS o,
  CASE WHEN isnan(DaySinceLastOrder) THEN NULL ELSE DaySinceLastOrder END AS r FROM customer_profiles)
SELECT CustomerID,
  coalesce(cu / CASE WHEN o = 0 THEN 1 ELSE o END > 0.7, false)::INTEGER AS price_sensitivity_flag,
  coalesce(NumberOfDeviceRegistered > 1, false)::INTEGER AS multi_device_user_flag,
  coalesce(Complain > 0 AND SatisfactionScore < 3, false)::INTEGER AS complaint_unresolved_flag,
  coalesce(r > 30, false)::INTEGER AS dormant_customer_flag,
  coalesce(Complain > 0 AND SatisfactionScore < 3 AND r > 30, false)::INTEGER AS at_risk_flag
FROM c"""

COLUMN_POWERS_SQL = """
SELECT CustomerID,
  CASE WHEN isnan(Tenure) THEN NULL ELSE Tenure ^ 2 END AS Tenure_power_2,
  CASE WHEN isnan(OrderCount) THEN NULL ELSE OrderCount ^ 2 END AS OrderCount_power_2,
  (SatisfactionScore::DOUBLE) ^ 2 AS SatisfactionScore_power_2,
  CASE WHEN isnan(DaySinceLastOrder) THEN NULL ELSE DaySinceLastOrder ^ 2 END AS DaySinceLastOrder_power_2
FROM customer_profiles"""
