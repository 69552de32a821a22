"""Vectors as binary values, and matrices of many rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str):
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(vector, finite), F.lit(False))


def pack(rows: DataFrame, group: list[str], columns: list[str], vector: str, most: int = 4096) -> DataFrame:
    """Rows of one group in one or more rows: the columns as binary 64-bit integers and
    the vectors as a binary matrix of doubles. A packed row holds `most` rows at most."""
    def run(batches):
        held, at = [], None

        def out():
            fields = {g: pa.array([v], pa.int64()) for g, v in zip(group, at)}
            fields |= {c: pa.array([np.array([r[i] for r in held], "<i8").tobytes()], pa.binary()) for i, c in enumerate(columns)}
            matrix = np.array([r[-1] for r in held], "<f8").tobytes()
            return pa.RecordBatch.from_pydict(fields | {vector: pa.array([matrix], pa.binary())})

        for batch in batches:
            for *own, values in zip(*[batch.column(c).to_pylist() for c in [*group, *columns, vector]]):
                key, rest = own[: len(group)], own[len(group):]
                if held and (key != at or len(held) >= most):
                    yield out()
                    held = []
                at = key
                held.append((*rest, values))
        if held:
            yield out()

    kinds = ", ".join([f"{g} long" for g in group] + [f"{c} binary" for c in [*columns, vector]])
    typed = rows.select(*[F.col(c).cast("long").alias(c) for c in [*group, *columns]], F.col(vector).cast("array<double>").alias(vector))
    return typed.repartition(*group).sortWithinPartitions(*group, *columns).mapInArrow(run, kinds)


def matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, "<f8").reshape(rows, -1)


def integers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<i8")
