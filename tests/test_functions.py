"""Tests for column expressions, using hand-picked and exhaustively generated inputs."""

import csv
import itertools
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadtide import periods
from roadtide.functions import delimited, geojson, levels, text, times
from roadtide.operators.zoning import with_coordinates, with_geometry
from roadtide.plans.maps import hour_title
from tests import made_up


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, df.select(expression).toArrow().column(0).to_pylist()))


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parse_measure_returns_exact_decimal_or_null(spark):
    valid = {
        "7": "7",
        " -1 ": "-1",
        "+.5": "0.5",
        "5.": "5",
        "1.5E1": "15",
        "0.0000005": "0.000001",
        "-5e-7": "-0.000001",
        "0." + "3" * 60: "0.333333",
        "0" * 50 + "1": "1",
        "999999999999.999999": "999999999999.999999",
        "1e-999999999": "0",
        "0e999": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "12,5",
        "1e12",
        "1e999999999",
        "7\n",
        "\t7",
        "7d",
        "0x1",
        "٧",
    ]
    expected = {
        **{raw: Decimal(parsed) for raw, parsed in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, text.parse_measure("x"), list(expected)) == expected


def test_parse_instant_accepts_only_strict_iso_format(spark):
    valid = {
        "2024-01-14": utc(2024, 1, 14),
        "2024-01-14T08:00:00+00:00": utc(2024, 1, 14, 8),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-01-14T08:00:00.000001Z": utc(2024, 1, 14, 8, 0, 0, 1),
        "2024-01-14T08:00:00-18:00": utc(2024, 1, 15, 2),
        "2024-02-29T00:00:00+05:30": utc(2024, 2, 28, 18, 30),
        "1500-01-01T00:00:00+00:00": utc(1500, 1, 1),
    }
    invalid = [
        None,
        "2023-02-29T08:00:00+00:00",
        "2024-1-14",
        "2024-01-14Z",
        "2024-01-14T08:00",
        "2024-01-14T23:59:60",
        "2024-01-14T08:00:00.1234567",
        "2024-01-14T08:00:00+18:01",
        "2024-01-14T08:00:00+0100",
        "2024-01-14\n",
        "0000-01-01",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, times.parse_instant("x"), list(expected)) == expected
    round_tripped = times.parse_instant(times.format_instant(times.parse_instant("x")))
    assert evaluate(spark, round_tripped, list(valid)) == valid


def test_parse_point_requires_comma_space_separator(spark):
    point = {"lat": 48.5, "lon": 2.5}
    expected = {
        **dict.fromkeys(["48.5, 2.5", " 48.5 ,  2.5 ", "4.85e1, +2.5, high"], point),
        **dict.fromkeys(
            [None, "48.5,2.5", "48.5", "48.5, ", "nan, 2", "1e12, 2", "48.5, 2.5,3"]
        ),
    }
    assert evaluate(spark, text.parse_point("x"), list(expected)) == expected


def test_congestion_colours_at_class_boundaries(spark):
    expected = {
        -0.001: "red",
        0.0: "green",
        14.999: "green",
        15.0: "yellow",
        30.0: "orange",
        49.999: "orange",
        50.0: "red",
        None: "red",
    }
    colour = levels.class_colour(levels.congestion_class("x", None))
    assert evaluate(spark, colour, list(expected), "double") == expected


def test_exact_mean_sort_key_matches_fraction_ordering(spark):
    totals = [
        "0",
        "0.000001",
        "-0.000001",
        "1",
        "-2",
        "999999999999.000001",
        "999999999999.000002",
    ]
    means = [
        (Decimal(total) * factor, n * factor)
        for total in totals
        for n in (1, 3)
        for factor in (1, 70)
    ]
    df = spark.createDataFrame(means, "total decimal(38,6), n bigint")
    keys = [tuple(row[0]) for row in df.select(levels.exact_mean_sort_key()).collect()]
    fractions = [Fraction(total) / n for total, n in means]
    for (key_a, mean_a), (key_b, mean_b) in itertools.permutations(
        zip(keys, fractions), 2
    ):
        assert (key_a < key_b) == (mean_a < mean_b)


def test_hour_title_strips_only_positive_utc_offsets(spark):
    expected = {
        "2021-12-15T08:00:00+01:00": "Paris : 2021-12-15 08:00:00",
        "2021-12-15T08:00:00-03:00": "Paris : 2021-12-15 08:00:00-03:00",
        "2021-12-15T08:00:00Z": "Paris : 2021-12-15 08:00:00Z",
    }
    assert evaluate(spark, hour_title("x"), list(expected)) == expected


def test_field_parsing_matches_stdlib_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a"; ', repeat=n)
    ]
    lines.append('"' + '""x' * 30_000 + '";end')
    fields = delimited.raw_fields("x")
    values = evaluate(spark, F.transform(fields, delimited.unquote), lines)
    has_unclosed_quote = evaluate(spark, delimited.has_unclosed_quote(fields), lines)
    for line in lines:
        assert values[line] == [
            field or None for field in next(csv.reader([line], delimiter=";"))
        ]
        is_multiline_record = len(list(csv.reader([line, "next"], delimiter=";"))) == 1
        assert has_unclosed_quote[line] == is_multiline_record


def test_first_line_matches_first_element_of_split_lines(spark):
    bodies = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("a\r\n\ufeff", repeat=n)
    ]
    first_lines = evaluate(spark, delimited.first_line("x"), bodies)
    assert first_lines == evaluate(spark, F.get(delimited.split_lines("x"), 0), bodies)
    assert first_lines["\ufeff\r\na\r"] == "a\r"


def test_coordinates_preserve_nesting_and_values(spark):
    geoms = [
        '{"coordinates": "[1]"}',
        '{"coordinates": []}',
        '{"coordinates": [null, 1e-7]}',
        "{'coordinates': []}",
    ]
    zones = made_up.make_edge_case_dataset()["zones"] + [
        made_up.zone("x", 0, geom) for geom in geoms
    ]
    for row in with_coordinates(made_up.make_df(spark, "zones", zones)).collect():
        try:
            expected = json.loads(row.geom)["coordinates"]
        except (TypeError, ValueError, KeyError):
            expected = None
        if isinstance(expected, list):
            assert (
                json.loads(row.geom_custom) == expected and " " not in row.geom_custom
            )
        else:
            assert row.geom_custom is None


def test_to_valid_polygon_closes_rings_and_applies_the_right_hand_rule(spark):
    clockwise = [[0, 0, 9], [0, 4, 9], [4, 4, 9], [4, 0, 9]]
    hole = made_up.box(1, 1)
    zones = made_up.make_df(
        spark,
        "zones",
        [made_up.zone("a", 1, made_up.make_polygon_geojson(clockwise, hole, [[1]]))],
    )
    polygon = (
        with_geometry(zones).select(geojson.to_valid_polygon("geometry")).first()[0]
    )
    assert polygon.asDict() == {
        "type": "Polygon",
        "coordinates": [made_up.box(0, 0, 4), hole[::-1]],
    }


@pytest.mark.parametrize(
    "value", ["15/01/2024", "20240115", "2024-02-30", "2024-01-15T08", ""]
)
def test_to_date_rejects_invalid_date_strings(value):
    with pytest.raises(ValueError):
        periods.to_date(value)


def test_time_range_returns_run_dates_only_for_covered_days():
    assert periods.to_date("2024-01-02T23:45:10-05:00") == date(2024, 1, 2)
    assert periods.TimeRange.between("2024-01-01", "2024-01-02").run_dates() == [
        date(2024, 1, 2)
    ]
    assert periods.TimeRange.between("2024-01-01", "2024-01-01").run_dates() == []
    assert periods.TimeRange.trailing_day("2024-01-02").run_dates() == [
        date(2024, 1, 2),
        date(2024, 1, 3),
    ]
