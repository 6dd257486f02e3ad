"""Control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however often it is referenced downstream. Use at most once per projection.

    The optimizer inlines a column's expression into the filters and lambdas that reference it, but a generator
    acts as an optimization barrier.
    """
    return explode(array(expr))
