"""Column transformation helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns


def convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply one conversion to several columns of the same type.

    The conversion appears once in the query plan rather than once per column, which matters for
    deeply nested expressions over the nine technology columns.
    """
    converted = df.withColumn("converted", F.transform(F.array(*columns), convert))
    unpack_exprs = {
        column: f"converted[{index}]" for index, column in enumerate(columns)
    }
    return converted.withColumns(exprs_to_columns(**unpack_exprs)).drop("converted")
