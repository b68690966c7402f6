"""Array and map literals, each built with a single JVM call instead of several per element."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_element_at


def literal_array(items: Iterable[str | int]) -> Column:
    """Build an array literal from strings or integers."""
    return expr(f"array({_to_sql_list(items)})")


def look_up(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Return the value for ``key`` in ``mapping``, or null if the key is missing."""
    entries = _to_sql_list(part for entry in mapping.items() for part in entry)
    return try_element_at(expr(f"map({entries})"), key)


def is_one_of(column_name: str, items: Sequence[object]) -> Column:
    """Build an ``IN`` predicate on the named column that can be pushed down to a Parquet scan."""
    if items and all(isinstance(item, int) for item in items):
        return expr(f"`{column_name}` IN ({_to_sql_list(items)})")
    return col(column_name).isin(list(items))


def _to_sql_list(items: Iterable[str | int]) -> str:
    return ", ".join(
        _quote_sql_string(item) if isinstance(item, str) else str(item)
        for item in items
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
