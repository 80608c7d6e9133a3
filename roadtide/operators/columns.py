"""Utilities for validating, naming and transforming DataFrame columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtide.functions.text import quoted

_NUMBERED_SUFFIX_PATTERN = re.compile(r"~\d+\Z")


def require_columns(
    df: DataFrame, required: Sequence[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lack required columns: {', '.join(missing)}")
    return df


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map each header name to a unique column name, appending ``~2``, ``~3`` and so on to avoid collisions.

    Spark column names are case-insensitive, and a leading underscore is reserved for the jobs' internal columns.
    """
    used = {name.lower() for name in reserved}
    column_mapping = {}
    for name in sorted(set(names)):
        unsuffixed = (
            []
            if name.startswith("_") or _NUMBERED_SUFFIX_PATTERN.search(name)
            else [name]
        )
        candidates = chain(unsuffixed, (f"{name}~{suffix}" for suffix in count(2)))
        column_mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(column_mapping[name].lower())
    return column_mapping


def get_original_header_name(column: str) -> str:
    """Return the header name, without any suffix added by :func:`deduplicate_column_names`."""
    return _NUMBERED_SUFFIX_PATTERN.sub("", column)


def empty_strings_to_null(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns (all by default), replacing empty strings with null."""
    dtypes = dict(df.dtypes)

    def build_select_expr(name: str) -> str:
        column = quoted(name)
        return (
            f"nullif({column}, '') AS {column}"
            if dtypes.get(name) == "string"
            else column
        )

    return df.selectExpr(*map(build_select_expr, names or df.columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After a plain ``withColumns``, Spark inlines a column's expression into every filter on it, so
    text would be parsed repeatedly. A generator acts as a barrier to predicate pushdown.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
