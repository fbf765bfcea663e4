"""Python functions as Arrow-batched column functions, for the few formats that Spark cannot read or write."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def batched_udf(function: Callable, data_type: str) -> Callable[..., Column]:
    """Apply ``function`` to whole documents or shapes. Arrays reach it as lists, and structs as dictionaries."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, data_type)
