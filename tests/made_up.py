"""Small input tables for the tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ID_FIELDS = [("fetch_id", pa.int64()), ("feed_id", pa.int64())]
_RESPONSE_FIELDS = [
    ("fetched_at", _TIMESTAMP_TYPE),
    ("http_status", pa.int32()),
    ("body", pa.binary()),
]


def _string_fields(names):
    return [(name, pa.string()) for name in names.split()]


SCHEMAS = {
    "readings": pa.schema(
        [
            *_string_fields("iu_ac road_name t_1h flow k geo_point_2d note"),
            ("received_at", _TIMESTAMP_TYPE),
        ]
    ),
    "zones": pa.schema(
        [*_string_fields("c_qu l_qu c_ar geom geom_x_y"), ("zone_ord", pa.int64())]
    ),
    "road_segments": pa.schema(_string_fields("iu_ac road_name geo_point_2d")),
    "reading_exports": pa.schema(
        [*_ID_FIELDS, *_string_fields("execution_date"), *_RESPONSE_FIELDS]
    ),
    "zone_exports": pa.schema([*_ID_FIELDS, *_RESPONSE_FIELDS]),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b";c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "Île 🚧",
    '""',
    "#",
]
EDGE_CASE_MEASURES = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "12,5",
    " 7.5 ",
    "-3",
    "+30",
    ".5",
    "5.",
    "1.5e1",
    "1e12",
    "7d",
]
EDGE_CASE_POSITIONS = [
    None,
    "",
    "48.5,2.5",
    "2.005, 48.005",
    "0, 0",
    "95, 200",
    "north, east",
    "48.005, ",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-01-32T08:00:00+00:00",
    "2024-01-14T24:00:00+00:00",
    "2024-01-14T08:00",
    " 2024-01-14T08:00:00+00:00",
    "2024-01-14",
    "2024-01-14 23:30:00",
    "2024-01-14T13:00:00.25Z",
    "2024-01-15T01:00:00+02:00",
    "2024-01-14T22:00:00-03:00",
    "2024-01-15T12:30:00Z",
    "2024-01-14T12:30:00Z",
    "2024-01-15T17:59:59+18:00",
    "2000-01-01T00:00:00+00:00",
    "1969-12-31T23:30:00Z",
]


def table(name, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows))


def write_tables(folder, **rows_by_table):
    """Write every input table as Parquet and return the folder. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def reading(sensor_id, hour, k, position="0.5, 0.5", **overrides):
    """Build a reading row. ``hour`` is a timestamp string, a number of hours after ``START``, or None."""
    t_1h = (
        hour
        if hour is None or isinstance(hour, str)
        else (START + hour * HOUR).isoformat()
    )
    fields = {"iu_ac": sensor_id, "t_1h": t_1h, "k": k if k is None else str(k)}
    return {**fields, "geo_point_2d": position, "received_at": START, **overrides}


def zone(code, order, outline, district="1", **overrides):
    """Build a zone row. ``outline`` is a coordinate ring or a raw geometry string."""
    geom = make_polygon_geojson(outline) if isinstance(outline, list) else outline
    return {
        "c_qu": code,
        "zone_ord": order,
        "geom": geom,
        "c_ar": district,
        **overrides,
    }


def make_download(fetch_id, body, feed=1, run_date="2024-01-02", minute=0, status=200):
    return {
        "fetch_id": fetch_id,
        "feed_id": feed,
        "execution_date": run_date,
        "fetched_at": START + timedelta(minutes=minute),
        "http_status": status,
        "body": body.encode() if isinstance(body, str) else body,
    }


def make_polygon_geojson(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def box(west, south, width=1, height=None):
    east = round(west + width, 8)
    north = round(south + (height or width), 8)
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_wavy_circle(x, y, radius, num_vertices):
    angles = (2 * math.pi * i / num_vertices for i in range(num_vertices))
    polar_coords = ((a, radius * (1 + 0.2 * math.sin(9 * a))) for a in angles)
    return [
        [round(x + r * math.cos(a), 8), round(y + r * math.sin(a), 8)]
        for a, r in polar_coords
    ]


def make_edge_case_dataset():
    """Generate rows for all input tables, covering each kind of data quality issue."""
    rng = random.Random(7)
    zones = _make_edge_case_zones(rng)
    readings = _make_edge_case_readings(rng)
    segments = [reading(str(i % 70), 0, 0, _random_position(rng)) for i in range(90)]
    return {
        "zones": zones,
        "readings": readings,
        "road_segments": segments + rng.sample(readings, 60) + readings[-60:],
        "reading_exports": _make_edge_case_reading_exports(readings),
        "zone_exports": _make_edge_case_zone_exports(zones),
    }


def _random_position(rng):
    return f"{rng.uniform(47.997, 48.033):.8f}, {rng.uniform(1.997, 2.043):.8f}"


def _make_edge_case_zones(rng):
    cells = [
        box(round(2 + x / 100, 2), round(48 + y / 100, 2), 0.01)
        for x in range(4)
        for y in range(3)
    ]
    outlines = [
        *cells[:7],
        cells[7][::-1],
        cells[8][:-1],
        [[*vertex, 35] for vertex in cells[9]],
        make_polygon_geojson(cells[10], box(2.032, 48.012, 0.006)),
        json.dumps({"type": "MultiPolygon", "coordinates": [[cells[11]]]}),
        cells[0],
        [[2.001, 48.001], [2.019, 48.018], [2.019, 48.002], [2.001, 48.013]],
        [[2.001, 48.001], [2.003, 48.003], [2.002, 48.002], [2.004, 48.004]],
        make_wavy_circle(2.02, 48.02, 0.006, 300),
        box(-60, -60, 100),
        [[2, 48], [3, 48]],
        [[2, 48], ["3", 48], [3, 49]],
        make_polygon_geojson(cells[1])[:-9],
        make_polygon_geojson(cells[1]) + " trailing",
        "[1, 2]",
        "{}",
        "",
        None,
        *[cells[0]] * 3,
        *[cells[1]] * 2,
        *[box(50, 50)] * 3,
        "{}",
    ]
    zone_orders = rng.sample(range(100), len(outlines))
    return [
        zone(
            str(index),
            zone_orders[index],
            outline,
            ["1", "2", "10", "1", "2", "", "10", None][index % 8],
            l_qu=EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
            geom_x_y=(
                _random_position(rng) if index % 4 else rng.choice(EDGE_CASE_POSITIONS)
            ),
        )
        for index, outline in enumerate(outlines)
    ]


def _make_edge_case_readings(rng):
    positions = {str(index): _random_position(rng) for index in range(14)}
    positions |= {
        "01": positions["1"],
        "corner": "48.01, 2.01",
        "rim": "48.03, 2.005",
        "far": "48.2, 2.0",
    }
    rows = []
    for index, (sensor_id, position) in enumerate(positions.items()):
        for hour in range(17 * 24):
            level = (
                8
                + 2 * index
                + 25 * math.sin((hour + index) * math.pi / 24) ** 4
                + rng.gauss(0, 4)
            )
            k = "7" if sensor_id == "3" and 40 <= hour < 60 else round(level, 1)
            geo_point = "48.025, 2.005" if sensor_id == "5" and hour > 200 else position
            received_at = START + (hour + rng.choice([1] * 30 + [24, 25, 200])) * HOUR
            if rng.random() < 0.9:
                rows.append(
                    reading(
                        sensor_id,
                        hour,
                        k,
                        geo_point,
                        flow=str(int(12 * level)),
                        received_at=received_at,
                    )
                )
    rows += rng.sample(rows, 200)
    rows += [reading("2", 330 + i % 3, i % 90, positions["2"]) for i in range(3000)]
    rows += [reading("4", 5, "999999999999.5", positions["4"])] * 12
    rows += [
        reading("roving", hour, hour % 60, _random_position(rng))
        for hour in range(300, 340)
    ]
    edge_cases_by_column = {
        "t_1h": EDGE_CASE_TIMESTAMPS,
        "k": EDGE_CASE_MEASURES,
        "note": EDGE_CASE_TEXTS,
        "road_name": EDGE_CASE_TEXTS,
        "iu_ac": [None, ""],
        "geo_point_2d": [*EDGE_CASE_POSITIONS, " 48.015 ,  2.015 , 40"],
    }
    base_rows = list(rows)
    for column, values in edge_cases_by_column.items():
        rows += [
            {**rng.choice(base_rows), column: value}
            for value in values * (5 if "geo" in column else 20)
        ]
    return rows


def _to_csv(columns, rows, line_terminator="\n"):
    def escape_field(value):
        value = value or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if ";" in value or '"' in value
            else value
        )

    lines = [columns, *([row.get(name) for name in columns] for row in rows)]
    return "".join(
        ";".join(map(escape_field, line)) + line_terminator for line in lines
    )


def _make_edge_case_reading_exports(readings):
    columns = ["iu_ac", "road_name", "t_1h", "flow", "k", "geo_point_2d", "note"]
    drifted_columns = ["", "k", "lanes", "geo_point_2d", "t_1h", "iu_ac", ""]

    def get_day_readings(day):
        next_midnight = f"2024-01-{day + 1:02}T00:00:00+00:00"
        return [
            row
            for row in readings
            if f"2024-01-{day:02}" <= (row["t_1h"] or "") <= next_midnight
        ]

    revised_rows = [
        {**row, "k": "44", "lanes": "2"} for row in get_day_readings(3)[::3]
    ] + [reading("new", 50, 1)]
    malformed = '9;"open;2024-01-05T01:00:00Z;1;2;3;4\n9;short\n\n\r\n9;"a"b;2024-01-05;1;2;3;4;5\n;\n9;x;y;1;2;3;"'
    responses = [
        (_to_csv(columns, get_day_readings(3)), 1, "2024-01-04", 0, 200),
        (
            "\ufeff\r\n" + _to_csv(drifted_columns, revised_rows, "\r\n"),
            1,
            "2024-01-04T06:45:10.25+00:00",
            5,
            200,
        ),
        ("<html>Back soon; really</html>", 1, "2024-01-04", 9, 200),
        (_to_csv(columns, get_day_readings(5)[:50]), 1, "2024-01-06", 3, 200),
        (
            _to_csv(columns, get_day_readings(5)) + malformed,
            1,
            "2024-01-06 23:00:00-05:00",
            3,
            200,
        ),
        (_to_csv(columns, get_day_readings(14)), 2, "2024-01-15", 0, 200),
        (_to_csv(columns, get_day_readings(15)), 2, "2024-01-16", 0, 200),
        (_to_csv(columns, get_day_readings(7)), 2, "2024-01-08", 0, 200),
        (_to_csv(columns, []), 2, "2024-01-08", 1, 200),
        (_to_csv(columns, get_day_readings(3)[:9]), 2, "2024-01-04", 1, 200),
        (_to_csv(columns, get_day_readings(8)), 2, "09/01/2024", 0, 200),
        (_to_csv(columns, get_day_readings(9)), 3, "2024-01-10", 0, 500),
        (_to_csv([*columns, "k"], get_day_readings(9)), 3, "2024-01-10", 1, 200),
        (_to_csv(["iu_ac", "t_1h", "K", "geo_point_2d"], []), 3, "2024-01-10", 2, 200),
        (_to_csv(columns, [{"note": "é"}]).encode("latin-1"), 3, "2024-01-10", 3, 200),
        ("\ufeff\n\r\n", 3, "2024-01-11", 0, 200),
        ("", 3, "2024-01-11", 1, 200),
        (None, 3, "2024-01-11", 2, 200),
        (None, 3, "2024-01-11", 3, None),
    ]
    return [
        make_download(fetch_id, *response)
        for fetch_id, response in enumerate(responses)
    ]


def _make_edge_case_zone_exports(zones):
    columns = ["c_qu", "l_qu", "c_ar", "geom", "geom_x_y"]
    feed_2_zones = [
        *zones[:4],
        {**zones[4], "geom": None},
        zone("new", 0, box(2.03, 48.02, 0.02)),
        zone("newer", 0, box(2.025, 48.015, 0.03)),
        zone("", 0, box(2, 48, 1)),
    ]
    feed_10_zones = [
        {**zones[1], "l_qu": "loses"},
        {**zones[8], "geom": make_polygon_geojson(box(2.015, 48.02, 0.01))},
    ]
    return [
        make_download(
            1,
            _to_csv(["", *columns[::-1]], feed_10_zones, "\r\n") + 'cut;"off',
            feed=10,
        ),
        make_download(2, _to_csv(columns, zones), feed=2),
        make_download(3, _to_csv(columns, feed_2_zones), feed=2),
        make_download(4, _to_csv(columns[1:], zones), feed=2, minute=9),
        make_download(5, None, feed=3, status=503),
    ]
