"""The shipped feature set as a fitted pipeline.

Group means, score ranges, ranks and standard scores are learned from the rows
of the fit and kept in the model. A customer's features therefore don't depend
on who else is in the file, and one saved model turns raw rows into features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline

from churnscope.operators import features as FE
from churnscope.operators.stages import StateModel
from churnscope.plans import customers as CU
from churnscope.plans import presets as PR


class RowFeatures(StateModel):
    """Features that need nothing but the row: arithmetic, interactions, stages, tiers, flags and squares."""

    def apply(self, df, spec, state):
        out = FE.interaction_features(FE.arithmetic_features(df, PR.ARITHMETIC), PR.INTERACTIONS)
        rules = {"customer_lifecycle_stage": CU.lifecycle_expr(), "value_tier": CU.value_tier_expr(), **CU.risk_flag_exprs()}
        return FE.column_powers(out.withColumns({n: e.cast("int") for n, e in rules.items()}), PR.POWERS)


class MissingAsZero(StateModel):
    """Whatever number is still missing becomes 0."""

    def apply(self, df, spec, state):
        return df.na.fill(0)


def feature_pipeline(first: Sequence = ()) -> Pipeline:
    """The shipped features, to be fitted on training rows; ``first`` are stages that come before, such as filling."""
    return Pipeline(stages=[
        *first,
        FE.GroupStats(PR.GROUP_MEANS),
        FE.MinMaxScores(PR.BEHAVIOUR_SCORES),
        FE.PercentileRanks(PR.PERCENTILE_RANK_COLUMNS),
        FE.ZScores(PR.ZSCORE_COLUMNS),
        RowFeatures(),  # after all that is learned, which reads raw columns only
        MissingAsZero(),
    ])
