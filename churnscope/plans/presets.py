"""The customer schema's shipped settings: feature definitions, rules, weights and bins.

These values define the customer feature set and must stay as they are for
results to match the documented feature table.
"""

from __future__ import annotations

from churnscope.operators.features import Arithmetic, GroupStat

ID = "CustomerID"
LABEL = "Churn"

# The seven columns of the raw export that can be missing.
INCOMPLETE = [
    "Tenure",
    "WarehouseToHome",
    "HourSpendOnApp",
    "OrderAmountHikeFromlastYear",
    "CouponUsed",
    "OrderCount",
    "DaySinceLastOrder",
]

# The thirteen numeric features (numeric columns other than the id and the label), in table order.
NUMERIC_FEATURES = [
    "Tenure",
    "CityTier",
    "WarehouseToHome",
    "HourSpendOnApp",
    "NumberOfDeviceRegistered",
    "SatisfactionScore",
    "NumberOfAddress",
    "Complain",
    "OrderAmountHikeFromlastYear",
    "CouponUsed",
    "OrderCount",
    "DaySinceLastOrder",
    "CashbackAmount",
]

TEXT_FEATURES = ["PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus"]

# Shipped arithmetic features: fourteen safe ratios, then five log1p transforms.
ARITHMETIC = [
    Arithmetic("app_usage_per_order", "ratio", ("HourSpendOnApp", "OrderCount")),
    Arithmetic("orders_per_tenure_month", "ratio", ("OrderCount", "Tenure")),
    Arithmetic("app_usage_per_day_active", "ratio", ("HourSpendOnApp", "DaySinceLastOrder")),
    Arithmetic("cashback_per_order", "ratio", ("CashbackAmount", "OrderCount")),
    Arithmetic("coupon_usage_rate", "ratio", ("CouponUsed", "OrderCount")),
    Arithmetic("order_growth_velocity", "ratio", ("OrderAmountHikeFromlastYear", "Tenure")),
    Arithmetic("complaint_per_order", "ratio", ("Complain", "OrderCount")),
    Arithmetic("orders_per_complaint", "ratio", ("OrderCount", "Complain")),
    Arithmetic("order_momentum", "ratio", ("OrderCount", "DaySinceLastOrder")),
    Arithmetic("tenure_to_days_inactive_ratio", "ratio", ("Tenure", "DaySinceLastOrder")),
    Arithmetic("devices_per_order", "ratio", ("NumberOfDeviceRegistered", "OrderCount")),
    Arithmetic("device_adoption_rate", "ratio", ("NumberOfDeviceRegistered", "Tenure")),
    Arithmetic("satisfaction_per_tenure", "ratio", ("SatisfactionScore", "Tenure")),
    Arithmetic("satisfaction_per_order", "ratio", ("SatisfactionScore", "OrderCount")),
    Arithmetic("log_order_count", "log", ("OrderCount",)),
    Arithmetic("log_coupon_used", "log", ("CouponUsed",)),
    Arithmetic("log_tenure", "log", ("Tenure",)),
    Arithmetic("log_days_since_last_order", "log", ("DaySinceLastOrder",)),
    Arithmetic("log_warehouse_to_home", "log", ("WarehouseToHome",)),
]

# Shipped group means: (feature name, group column, averaged column).
GROUP_MEANS = [
    GroupStat("avg_tenure_by_complain_status", "Complain", "Tenure"),
    GroupStat("avg_orders_by_complain_status", "Complain", "OrderCount"),
    GroupStat("avg_satisfaction_by_complain_status", "Complain", "SatisfactionScore"),
    GroupStat("avg_app_hours_by_gender", "Gender", "HourSpendOnApp"),
    GroupStat("avg_orders_by_gender", "Gender", "OrderCount"),
    GroupStat("avg_cashback_by_gender", "Gender", "CashbackAmount"),
    GroupStat("avg_app_hours_by_marital_status", "MaritalStatus", "HourSpendOnApp"),
    GroupStat("avg_orders_by_marital_status", "MaritalStatus", "OrderCount"),
    GroupStat("avg_satisfaction_by_marital_status", "MaritalStatus", "SatisfactionScore"),
    GroupStat("avg_orders_by_city_tier", "CityTier", "OrderCount"),
    GroupStat("avg_distance_by_city_tier", "CityTier", "WarehouseToHome"),
    GroupStat("avg_satisfaction_by_city_tier", "CityTier", "SatisfactionScore"),
    GroupStat("avg_orders_by_satisfaction", "SatisfactionScore", "OrderCount"),
    GroupStat("avg_tenure_by_satisfaction", "SatisfactionScore", "Tenure"),
    GroupStat("avg_days_inactive_by_satisfaction", "SatisfactionScore", "DaySinceLastOrder"),
    GroupStat("avg_orders_by_payment_mode", "PreferredPaymentMode", "OrderCount"),
    GroupStat("avg_cashback_by_payment_mode", "PreferredPaymentMode", "CashbackAmount"),
    GroupStat("avg_app_hours_by_device", "PreferredLoginDevice", "HourSpendOnApp"),
    GroupStat("avg_orders_by_device", "PreferredLoginDevice", "OrderCount"),
]

# Shipped interaction features: products of two columns, a missing factor skipped.
INTERACTIONS = [
    ("tenure_X_satisfaction", ("Tenure", "SatisfactionScore")),
    ("ordercount_X_cashback", ("OrderCount", "CashbackAmount")),
    ("hourspend_X_satisfaction", ("HourSpendOnApp", "SatisfactionScore")),
    ("coupon_X_orderamounthike", ("CouponUsed", "OrderAmountHikeFromlastYear")),
    ("coupon_X_ordercount", ("CouponUsed", "OrderCount")),
    ("complain_X_satisfaction", ("Complain", "SatisfactionScore")),
    ("complain_X_dayssince", ("Complain", "DaySinceLastOrder")),
    ("complain_X_ordercount", ("Complain", "OrderCount")),
    ("citytier_X_warehousetohome", ("CityTier", "WarehouseToHome")),
    ("warehousetohome_X_satisfaction", ("WarehouseToHome", "SatisfactionScore")),
    ("warehousetohome_X_ordercount", ("WarehouseToHome", "OrderCount")),
    ("tenure_X_ordercount", ("Tenure", "OrderCount")),
    ("tenure_X_cashback", ("Tenure", "CashbackAmount")),
    ("hourspend_X_devices", ("HourSpendOnApp", "NumberOfDeviceRegistered")),
    ("devices_X_ordercount", ("NumberOfDeviceRegistered", "OrderCount")),
]

# Behaviour scores: terms are [weight, column] or [weight, column, offset] meaning weight * (offset - column).
BEHAVIOUR_SCORES = {
    "engagement_score": [[2, "OrderCount"], [1.5, "HourSpendOnApp"], [10, "SatisfactionScore"], [5, "NumberOfDeviceRegistered"]],
    "churn_risk_score": [[2, "DaySinceLastOrder"], [15, "Complain"], [10, "SatisfactionScore", 5], [0.5, "WarehouseToHome"]],
    "loyalty_score": [[2, "Tenure"], [3, "OrderCount"], [10, "SatisfactionScore"], [-5, "Complain"]],
}

# Squared columns, without cross terms.
POWERS = [("Tenure", [2]), ("OrderCount", [2]), ("SatisfactionScore", [2]), ("DaySinceLastOrder", [2])]

PERCENTILE_RANK_COLUMNS = ["Tenure", "OrderCount", "CashbackAmount", "HourSpendOnApp", "DaySinceLastOrder"]
ZSCORE_COLUMNS = ["Tenure", "OrderCount", "SatisfactionScore", "DaySinceLastOrder"]

# Labelled binnings: (output name, column, edges, labels); bins are (a, b], the lowest also including a.
LABELLED_BINS = [
    ("tenure_segment", "Tenure", [0, 3, 12, 24, 100], ["New", "Growing", "Mature", "Veteran"]),
    ("order_frequency_tier", "OrderCount", [0, 5, 15, 30, 1000], ["Rare", "Occasional", "Frequent", "Power"]),
    ("satisfaction_tier", "SatisfactionScore", [0, 2, 3, 4, 6], ["Very Unsatisfied", "Unsatisfied", "Neutral", "Satisfied"]),
    ("app_usage_tier", "HourSpendOnApp", [0, 1, 3, 5, 100], ["Low", "Medium", "High", "Very High"]),
    ("distance_tier", "WarehouseToHome", [0, 10, 20, 30, 1000], ["Near", "Medium", "Far", "Very Far"]),
    ("inactivity_tier", "DaySinceLastOrder", [0, 7, 14, 30, 60, 1000], ["Active", "Recently Active", "Inactive", "At Risk", "Dormant"]),
    ("cashback_tier", "CashbackAmount", [0, 100, 200, 300, 10000], ["Low Value", "Medium Value", "High Value", "Premium"]),
]

# Configured caps for the outlier step.
CAP_BOUNDS = {"CashbackAmount": {"lower": 60.0, "upper": 300.0}}

DEFAULT_SEED = 42

# Features declared as data, in order: later ones use earlier ones.
DECLARED = [
    GroupStat("category_cashback", "PreferedOrderCat", "CashbackAmount", "median"),
    Arithmetic("cashback_gap", "difference", ("CashbackAmount", "category_cashback")),
    Arithmetic("cashback_above", "sqrt", ("cashback_gap",)),
    Arithmetic("contact_points", "sum", ("NumberOfAddress", "NumberOfDeviceRegistered")),
    Arithmetic("order_value", "product", ("OrderCount", "CashbackAmount")),
    Arithmetic("tenure_cubed", "power", ("Tenure",), 3.0),
]

# Grids of the configured first search, for clusters with hours to spare.
WIDE_GRIDS = {
    "logistic_regression": {"penalty": ["l1", "l2"], "C": [0.1, 0.5, 1.0, 5.0, 10.0]},
    "random_forest": {"n_estimators": [100, 200, 300], "max_depth": [5, 10, 15, 20], "min_samples_leaf": [1, 2, 4]},
    "boosted_trees": {
        "n_estimators": [100, 200, 300], "max_depth": [3, 5, 7, 9], "learning_rate": [0.01, 0.1, 0.3], "subsample": [0.7, 0.8, 1.0],
    },
}
