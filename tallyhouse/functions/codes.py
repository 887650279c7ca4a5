"""Column expressions for FIPS codes and measure type codes. Codes are always strings to preserve leading zeros."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model import TYPE_CODES


def zero_pad(code: Column | str, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes are not truncated, and null becomes all zeros."""
    text = F.coalesce(code, F.lit(""))
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def build_county_key(state_code: Column | str, county_code: Column | str) -> Column:
    """Concatenate the state and county codes into a nationally unique key. Return null if either is null."""
    return F.concat(state_code, county_code)


def padded_fips_columns() -> dict[str, Column]:
    """Return zero-padded ``statefips`` and ``countyfips`` expressions for use with ``withColumns``."""
    return {
        "statefips": zero_pad("statefips", 2),
        "countyfips": zero_pad("countyfips", 5),
    }


def label_to_type_code(label_col: str) -> Column:
    """Map feed labels to measure type codes. Unknown labels map to null."""
    return map_column_values(label_col, TYPE_CODES)


def type_code_to_measure(type_code_col: str = "type_code") -> Column:
    """Map type codes to measure names. Unknown codes map to null."""
    return map_column_values(
        type_code_col, {code: name for name, code in TYPE_CODES.items()}
    )


def map_column_values(column: str, mapping: Mapping[str, object]) -> Column:
    """Look up a column's values in a small literal map. Unmapped values become null."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        F.col(column)
    ]
