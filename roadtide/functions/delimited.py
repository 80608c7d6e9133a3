"""Split downloaded semicolon-delimited CSV bodies into lines and fields.

Spark's CSV reader applies one schema to all of its input and can't detect unclosed quotes. Each
download has its own header and may be truncated, so downloads are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtide.functions.text import ColumnOrName, as_column, blank_to_null

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def first_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line without splitting the rest, or null if there is none."""
    pattern = rf"^{BYTE_ORDER_MARK}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
    return blank_to_null(F.regexp_extract(text, pattern, 1))


def split_lines(text: ColumnOrName) -> Column:
    """Split on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = as_column(text)
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote extends to the end of the line."""
    line = as_column(line)
    field_pattern = F.lit(rf';((?:"{_QUOTED_TEXT})?+[^;]*+)')
    quote_aware_fields = F.regexp_extract_all(F.concat(F.lit(";"), line), field_pattern)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ";"))


def has_unclosed_quote(fields: ColumnOrName) -> Column:
    """Return whether the last raw field starts with an unclosed quote."""
    return F.element_at(fields, -1).rlike(rf'^"{_QUOTED_TEXT}\z')


def unquote(field: ColumnOrName) -> Column:
    """Unquote a raw field without trimming it. Empty values become null."""
    field = as_column(field)
    unescaped = F.replace(
        F.regexp_extract(field, rf'^"({_QUOTED_TEXT})', 1), F.lit('""'), F.lit('"')
    )
    after_quote = F.regexp_replace(field, rf'^"{_QUOTED_TEXT}"?', "")
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), F.concat(unescaped, after_quote))
        .otherwise(field)
    )
