"""Let-binding for reusing expensive subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Each reference to a column duplicates its whole expression tree, so a chain of conditional steps
    would otherwise grow exponentially.
    """
    return transform(array(value), lambda bound: body(bound))[0]
