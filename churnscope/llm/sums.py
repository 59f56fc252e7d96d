"""Sums of long vectors over all tasks, such as counts or steps of a model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECES = 8  # of a vector; each is added up in a task of its own
NAMES = ["name", "piece", "task", "data"]
SCHEMA = "name string, piece int, task int, data binary"


def vector_rows(vectors: Mapping[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What one task adds to the sums, as rows of ``SCHEMA``."""
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    for name, vector in vectors.items():
        for i, piece in enumerate(np.array_split(vector.astype(np.float32), PIECES)):
            yield pa.record_batch([pa.array([name]), pa.array([i], pa.int32()), pa.array([task], pa.int32()), pa.array([piece.tobytes()], pa.binary())], NAMES)


def summed(rows: DataFrame) -> dict[str, np.ndarray]:
    """The sum of each named vector. Only the sums reach the driver."""

    def add(batches):
        total = {}
        for batch in batches:
            for name, piece, _, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[name, piece] = total.get((name, piece), 0) + np.frombuffer(data, dtype=np.float32).astype(np.float64)
        for (name, piece), vector in total.items():
            yield pa.record_batch([pa.array([name]), pa.array([piece], pa.int32()), pa.array([vector.tobytes()], pa.binary())], ["name", "piece", "data"])

    # In the order of tasks, so that sums are the same in every run.
    placed = rows.repartition(PIECES, "name", "piece").sortWithinPartitions("name", "piece", "task")
    found = placed.mapInArrow(add, "name string, piece int, data binary").collect()
    out = {}
    for r in sorted(found, key=lambda r: (r["name"], r["piece"])):
        out.setdefault(r["name"], []).append(np.frombuffer(r["data"]))
    return {name: np.concatenate(pieces) for name, pieces in out.items()}
