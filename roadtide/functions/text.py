"""Strict parsers for the feeds' text fields. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MEASURE_TYPE = "decimal(18,6)"
NUMBER_LIMIT = 1e12

_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = rf" *+{_MANTISSA}(?:[eE][+-]?+\d++)?+ *+"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, since feed headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings, which the feeds use for missing values, to null. Whitespace is preserved."""
    return F.nullif(text, F.lit(""))


def parse_measure(text: ColumnOrName) -> Column:
    """Parse the traffic measure as an exact decimal with scale 6, so that sums are reproducible.

    Accepts decimal strings with an optional sign and exponent and a magnitude below 1e12. ``nan``,
    ``inf`` and ``12,5`` return null.
    """
    text = as_column(text)
    decimal_value = text.try_cast(MEASURE_TYPE)
    # Short-circuit tiny values: casting 1e-999999999 to a decimal would first expand all of its digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-7
    return F.when(text.rlike(rf"^{_MANTISSA}\z"), decimal_value).when(
        text.rlike(rf"^{_NUMBER}\z"), F.when(is_near_zero, 0).otherwise(decimal_value)
    )


def parse_point(text: ColumnOrName) -> Column:
    """Parse a ``"lat, lon"`` string into ``struct<lat, lon>``.

    The separator is a comma followed by a space. Extra components, such as elevation, are ignored.
    """
    text = as_column(text)
    lat = F.substring_index(text, ", ", 1).try_cast("double")
    lon = F.substring_index(F.substring_index(text, ", ", 2), ", ", -1).try_cast(
        "double"
    )
    well_formed = text.rlike(rf"^{_NUMBER}, {_NUMBER}(?:, |\z)")
    in_range = F.greatest(F.abs(lat), F.abs(lon)) < NUMBER_LIMIT
    return F.when(well_formed & in_range, F.struct(lat.alias("lat"), lon.alias("lon")))
