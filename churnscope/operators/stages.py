"""Base classes for fitted stages that plug into ``pyspark.ml.Pipeline``.

A stage learns a small, column-sized state on the cluster (fill values,
bounds, levels, ranges), keeps it on the driver as JSON, and applies it as
literal column expressions, so a fitted ``PipelineModel`` scores new batches
or streams with the statistics of its training rows. The state is saved
and loaded with the standard ML persistence.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class HasSpec(Params):
    spec = Param(Params._dummy(), "spec", "stage settings as JSON", typeConverter=TypeConverters.toString)

    def get_spec(self) -> dict:
        return json.loads(self.getOrDefault(self.spec)) if self.isDefined(self.spec) else {}


class HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state)) if self.isDefined(self.state) else {}


class SpecEstimator(Estimator, HasSpec, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator configured by a JSON-able dict."""

    model_class: type = None

    def __init__(self, **spec):
        super().__init__()
        self._set(spec=json.dumps(spec, sort_keys=True))

    def learn(self, df) -> dict:
        raise NotImplementedError

    def _fit(self, df):
        model = self.model_class()
        model._set(spec=self.getOrDefault(self.spec), state=json.dumps(self.learn(df), sort_keys=True))
        return model


class StateModel(Model, HasSpec, HasState, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage whose transform is built from its JSON state."""

    def __init__(self):
        super().__init__()

    def apply(self, df, spec: dict, state: dict):
        raise NotImplementedError

    def _transform(self, df):
        return self.apply(df, self.get_spec(), self.get_state())
