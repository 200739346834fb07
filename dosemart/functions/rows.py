"""Row-level expressions over multiple columns."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def fresh_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def pack_struct(columns: Iterable[str]) -> Column:
    """Pack columns into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is null. An empty column list yields false."""
    return expr(
        " OR ".join(f"{quoted(column)} IS NULL" for column in columns) or "false"
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return a sorted array of the names whose SQL condition is true."""
    name_exprs = ", ".join(
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return expr(f"array_compact(array({name_exprs}))")
