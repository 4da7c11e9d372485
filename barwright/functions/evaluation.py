"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(**values: Column) -> Column:
    """Return named columns for ``select`` that block predicate pushdown into their expressions.

    Spark inlines a column's expression into every filter that references it. For expensive ones,
    such as parsing a string or decoding a key, exploding a single-element array is far cheaper.
    """
    return inline(array(struct(*(value.alias(name) for name, value in values.items()))))
