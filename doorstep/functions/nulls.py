"""Predicates and sort keys for nullable columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_not_null(*columns: Column | str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns)) if columns else lit(True)


def nulls_last(value: Column) -> list[Column]:
    """Return sort keys that order ``value`` ascending with nulls last."""
    return [value.isNull(), value]
