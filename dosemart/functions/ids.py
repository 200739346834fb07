"""Expressions for detecting missing patient ids and generating replacements."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, replace, sha2

from dosemart.model import PLACEHOLDER_ID

_ID_DIGITS = 32


def is_valid_id(column: str = "paciente_id") -> Column:
    """Return true if the id is neither null nor the placeholder value."""
    return expr(f"{column} IS NOT NULL AND {column} <> '{PLACEHOLDER_ID}'")


def random_id() -> Column:
    """Generate a random 32-character hex id per row. Materialize the result to keep the ids stable."""
    return replace(expr("uuid()"), lit("-"))


def surrogate_id(column: str) -> Column:
    """Hash a column into a deterministic 32-character hex id.

    The prefix avoids collisions with pseudonyms that the registry may derive from the same value.
    """
    return sha2(concat(lit("dosemart:anonymous:"), column), 256).substr(1, _ID_DIGITS)
