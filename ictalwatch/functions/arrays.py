"""The bridge between array columns and numpy, and the rules that all signal measures share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MIN_SIGNAL_LENGTH = 8
NOISE_FLOOR = 1e-9


def apply_signal_udf(
    measure: Callable, returns: str, signal: Column | str, *arguments: Column | str
) -> Column:
    """Apply ``measure(doubles, *arguments)`` to every array of a column, in Arrow batches. Null stays null."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(columns[0], *(column.to_pylist() for column in columns[1:]))
        results = [
            (
                measure(
                    values.values.to_numpy(zero_copy_only=False).astype(np.float64),
                    *rest,
                )
                if values.is_valid
                else None
            )
            for values, *rest in rows
        ]
        return pa.array(results, arrow_type)

    apply.__name__ = measure.__name__
    return arrow_udf(apply, spark_type)(signal, *arguments)


def is_valid_signal(signal: str) -> Column:
    """Whether an array can be measured: at least 8 values, none of them null, NaN or infinite.

    NaN ranks above infinity, and a search that finds nothing answers null if the array holds a null.
    """
    return expr(f"""coalesce(size({signal}) >= {MIN_SIGNAL_LENGTH}
            AND array_min({signal}) > float('-Infinity') AND array_max({signal}) < float('Infinity')
            AND NOT array_contains({signal}, float('Infinity')), false)""")


def denoised(value: Column) -> Column:
    """Zero in place of magnitudes that can only be floating-point noise."""
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)
