"""Helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown of later filters on it.

    With a plain `withColumn`, Spark would inline the expression into the filter and evaluate it
    twice. It does not push the filter through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(expr), lambda x: body(x))[0]
