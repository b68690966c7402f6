"""Column expressions for quote-aware CSV parsing.

A quote starts a quoted cell only as the cell's first character; elsewhere outside quotes it is a literal. ``from_csv``
uses different rules, so it would split some records inconsistently with record boundary detection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
)

# All quantifiers are possessive, so cells of any length match without recursion.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CLOSED_QUOTES = rf'(?:"{_QUOTED_CONTENT}"|(?!"))'
# Captures text up to the next quote, then either an escaped quote or everything after the closing quote.
_QUOTED_SEGMENT = r'(?s)(?:\A"|\G)([^"]*+)(?:"(?:(")|(.*+))|\z)'


def truncate_at_carriage_return(line: Column) -> Column:
    """Return the text before the line's first carriage return."""
    return substring_index(line, "\r", 1)


def split_on_carriage_returns(line: Column) -> Column:
    """Split a line after each non-trailing carriage return, keeping the carriage returns."""
    has_embedded_cr = (
        octet_length(truncate_at_carriage_return(line)) < octet_length(line) - 1
    )
    return when(has_embedded_cr, split(line, r"(?<=\r)(?!\z)")).otherwise(array(line))


def has_unclosed_quote(line: Column, delimiter: str) -> Column:
    """Check whether a line that starts outside quotes ends inside a quoted cell."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_QUOTES}{_closed_remainder_pattern(delimiter)}"
    )


def stays_in_quotes(line: Column, delimiter: str) -> Column:
    """Check whether a line that starts inside quotes also ends inside a quoted cell."""
    return ~(
        line.contains('"')
        & line.rlike(rf'\A{_QUOTED_CONTENT}"{_closed_remainder_pattern(delimiter)}')
    )


def split_raw_cells(record: Column, delimiter: str) -> Column:
    """Split a record into cells, preserving quotes. Records without quotes use a much cheaper plain split."""
    escaped_delim = re.escape(delimiter)
    cell_pattern = rf'{escaped_delim}((?:"{_QUOTED_CONTENT})?+[^{escaped_delim}]*+)'
    quote_aware_cells = regexp_extract_all(
        concat(lit(delimiter), record), lit(cell_pattern), 1
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(
        split(record, escaped_delim)
    )


def unquote_cell(cell: Column) -> Column:
    """Remove the enclosing quotes from a ``split_raw_cells`` cell and unescape its doubled quotes."""
    return when(
        cell.startswith('"'), regexp_replace(cell, _QUOTED_SEGMENT, "$1$2$3")
    ).otherwise(cell)


def goes_on_after_quotes(cell: Column) -> Column:
    """Check whether a ``split_raw_cells`` cell has trailing text after its closing quote."""
    return cell.startswith('"') & cell.rlike(rf'\A"{_QUOTED_CONTENT}"(?!\z)')


def _closed_remainder_pattern(delimiter: str) -> str:
    """Build a regex matching a cell's unquoted remainder and all later cells, provided none has an unclosed quote."""
    escaped_delim = re.escape(delimiter)
    return rf"[^{escaped_delim}]*+(?:{escaped_delim}{_CLOSED_QUOTES}[^{escaped_delim}]*+)*+\z"
