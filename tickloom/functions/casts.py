"""Schema-aware casts of columns to dates and numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickloom.functions.clock import utc_date
from tickloom.functions.numeric import finite
from tickloom.functions.text import leading_date, parse_number


def as_date(df: DataFrame, col_name: str) -> Column:
    """Cast a string, timestamp or date column to date. Unparseable strings become null."""
    type_name = df.schema[col_name].dataType.typeName()
    if type_name == "string":
        return leading_date(col(col_name))
    return (
        utc_date(col_name)
        if type_name == "timestamp"
        else col(col_name).try_cast("date")
    )


def as_number(df: DataFrame, col_name: str) -> Column:
    """Cast a string or numeric column to double. Invalid and non-finite values become null."""
    if df.schema[col_name].dataType.typeName() == "string":
        return parse_number(col(col_name))
    return finite(col(col_name).cast("double"))
