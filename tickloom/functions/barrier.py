"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expression without changing its value.

    Use the result as a top-level column in ``select`` or ``withColumn``. Spark inlines a projected
    expression into every filter that references it, but never inlines a generator's output.
    """
    return explode(array(expr))
