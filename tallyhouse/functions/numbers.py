"""Column expressions for numeric parsing, and for aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_BASE = 100_000


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse digits with an optional sign. Return null for any other input or if the value overflows ``data_type``."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?\d+\z")).try_cast(data_type)


def parse_whole_number(text: Column | str) -> Column:
    """Parse like ``parse_integer``, but also accept values such as ``7.0``, a common format for exported counts."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?\d++(?=(?:\.0*)?\z)")).try_cast(
        "bigint"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def rate_per_100k(count_col: str, population_col: str = "population") -> Column:
    """Compute the rate per 100,000 residents, multiplying first so that equal ratios give identical doubles."""
    return F.try_divide(F.col(count_col) * float(RATE_BASE), population_col)


def sum_measure(type_code: str) -> Column:
    """Sum ``quantity`` for the given type code. Return null for groups with no matching rows."""
    return F.sum(F.when(F.col("type_code") == type_code, F.col("quantity")))
