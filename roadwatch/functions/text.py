"""Expressions for parsing integers from comma-separated text and formatting numbers as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    split,
    substring_index,
)

# Non-whitespace ASCII control characters.
_CONTROL_CHARACTERS = r"[\x00-\x08\x0e-\x1f\x7f]"


def castable_fields(line: Column, num_fields: int) -> Column:
    """Return a line's first ``num_fields`` fields, sanitised for ``try_cast`` to an integer.

    The cast accepts only a signed ASCII integer with optional surrounding whitespace, but it also trims control
    characters. Those are replaced first so that any field containing one fails the cast.
    """
    return split(
        regexp_replace(
            substring_index(line, ",", num_fields), _CONTROL_CHARACTERS, "?"
        ),
        ",",
    )


def two_decimals(value: Column) -> Column:
    """Format a number rounded to two decimal places, without an exponent or thousands separators.

    Unlike ``format_string``, a number pattern rounds the exact binary value, matching C and Python.
    """
    return call_function("format_number", value, lit("0.00"))


def natural_sort_key(text: Column) -> Column:
    """Build a natural sort key by zero-padding embedded numbers, so that ``9`` sorts before ``10``."""
    width = 20
    padded = regexp_replace(text, r"(\d+)", "0" * width + "$1")
    return regexp_replace(padded, rf"0*(\d{{{width},}})", "$1")
