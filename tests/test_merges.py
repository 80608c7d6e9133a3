"""Stored table writes are idempotent, rewrite only affected files, and recover from a crash at any step."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadtide.operators.placement import build_placements
from roadtide.plans import merges
from roadtide.sources import stored
from roadtide.sources.downloads import DownloadBatch, build_zone_edition
from roadtide.sources.files import Files
from tests.comparing import collect_sorted_tuples
from tests.made_up import HOUR, START, box, make_download, make_df, reading, zone


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "n bigint, part int")


def add_up(old, new):
    return old.unionByName(new).groupBy("part").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    table = stored.PartitionedTable(
        spark, str(tmp_path), "n bigint, part int", ["part"]
    )
    table.append(counts(spark, (1, 1), (1, 2)), "first")
    return table


@pytest.mark.parametrize(
    "point", ["before staging ends", "while replacing", "before the receipt"]
)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, table, tmp_path, monkeypatch, point
):
    original_move = Files.move

    def crash_after_old_file_removed(fs, source, target):
        if "/rows/" in source:
            assert not list_part_files(tmp_path / "part=1")
            stop()
        original_move(fs, source, target)

    faults = {
        "before staging ends": (Files, "write_text", stop),
        "while replacing": (Files, "move", crash_after_old_file_removed),
        "before the receipt": (Files, "touch", stop),
    }
    batch_df = counts(spark, (10, 1), (10, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*faults[point])
        table.merge(batch_df, [], add_up, "second")
    table.merge(batch_df, [], add_up, "second")
    assert collect_sorted_tuples(table.read()) == [(1, 2), (10, 3), (11, 1)]


def test_interrupted_append_completes_on_retry(spark, table, monkeypatch):
    original_move = Files.move
    batch_df = counts(spark, (5, 1), (5, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Files,
            "move",
            lambda fs, src, dst: (
                stop() if "part=2" in dst else original_move(fs, src, dst)
            ),
        )
        table.append(batch_df, "second")
    table.append(batch_df, "second")
    assert collect_sorted_tuples(table.read()) == [(1, 1), (1, 2), (5, 1), (5, 2)]


def test_replace_with_empty_batch_clears_partition(spark, table, tmp_path):
    table.replace(counts(spark, (0, 1)).select("part"), counts(spark), "second")
    assert collect_sorted_tuples(table.read()) == [(1, 2)]
    assert not list_part_files(tmp_path / "_staged")


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merge_touches_only_matching_keys_and_their_files(
    spark, request, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    table = stored.PartitionedTable(
        spark, str(tmp_path), "n bigint, part int", ["part"]
    )
    table.append(counts(spark, (1, 1), (2, 1)), "first")
    (unaffected_file,) = list_part_files(tmp_path / "part=1")
    table.append(counts(spark, (3, 1), (4, 1)), "second")

    def multiply_by_ten(old, new):
        assert collect_sorted_tuples(old.select("n")) == [(3,)]
        return new.withColumn("n", F.col("n") * 10)

    table.merge(counts(spark, (3, 1), (5, 1)), ["n"], multiply_by_ten, "third")
    assert collect_sorted_tuples(table.read().select("n")) == [
        (1,),
        (2,),
        (4,),
        (30,),
        (50,),
    ]
    assert (
        unaffected_file.exists() and len(list_part_files(tmp_path / "_replaced")) == 1
    )


def test_upsert_readings_is_order_independent_and_idempotent(spark, tmp_path):
    old = [reading("a", 0, 5), reading("a", 30, 6)]
    new = [
        reading("a", "2024-01-01T01:00:00+01:00", "", received_at=START + HOUR),
        reading("b", 0, 7),
    ]
    table = merges.latest_readings_table(spark, str(tmp_path))
    merges.upsert_readings(make_df(spark, "readings", new), table, 1)
    merges.upsert_readings(make_df(spark, "readings", old), table, 2)
    unaffected_files = list_part_files(tmp_path / "reading_date=2024-01-02")
    merges.upsert_readings(make_df(spark, "readings", new), table, 3)
    assert [(row[0], row[2]) for row in collect_sorted_tuples(table.read())] == [
        ("a", None),
        ("a", 6),
        ("b", 7),
    ]
    assert list_part_files(tmp_path / "reading_date=2024-01-02") == unaffected_files


def test_merge_revisions_is_idempotent(spark, tmp_path):
    table = merges.latest_readings_table(spark, str(tmp_path))
    merges.upsert_readings(make_df(spark, "readings", [reading("a", 0, 5)]), table, 1)
    body = "iu_ac;t_1h;k;geo_point_2d\na;2024-01-01;6;\nb;2024-01-01;7;"
    batch = DownloadBatch.of_readings(
        make_df(spark, "reading_exports", [make_download(1, body)])
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(merges.merge_revisions(batch, table, 2))
    ] == ["updated", "inserted"]
    files_after_merge = list_part_files(tmp_path)
    assert [
        row[-1]
        for row in collect_sorted_tuples(merges.merge_revisions(batch, table, 3))
    ] == ["unchanged"] * 2
    assert list_part_files(tmp_path) == files_after_merge


def test_update_congestion_is_idempotent_and_skips_other_partitions(spark, tmp_path):
    initial_df = make_df(
        spark,
        "readings",
        [reading("a", 0, 10), reading("a", 1, 10), reading("a", 24, 10)],
    )
    placements = build_placements(
        initial_df, make_df(spark, "zones", [zone("z", 1, box(0, 0))])
    )
    table = merges.congestion_table(spark, str(tmp_path))
    merges.update_congestion(initial_df, placements, table, 1)
    unaffected_files = list_part_files(tmp_path / "reading_date=2024-01-02")
    for _ in range(2):
        merges.update_congestion(
            make_df(spark, "readings", [reading("a", 0, 50)]), placements, table, 2
        )
    assert [
        row[2:]
        for row in collect_sorted_tuples(merges.get_congestion_changes(table, 2))
    ] == [
        (2, 30.0, 2, 0, "updated"),
        (1, 10.0, 0, 0, "kept"),
        (1, 10.0, 0, 0, "kept"),
    ]
    assert list_part_files(tmp_path / "reading_date=2024-01-02") == unaffected_files


def test_lookup_resolves_only_new_positions_and_survives_failed_write(spark, tmp_path):
    table = merges.lookup_table(spark, str(tmp_path))
    one_sensor_df, two_sensors_df = (
        make_df(spark, "readings", [reading(s, 0, 1) for s in ids])
        for ids in ("a", "ab")
    )
    merges.update_lookup(
        one_sensor_df, make_df(spark, "zones", [zone("old", 1, box(0, 0))]), table
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(
            table.read().withColumn("c_qu", F.raise_error("stopped").cast("string"))
        )
    assert table.read().count() == 1
    for _ in range(2):
        merges.update_lookup(
            two_sensors_df, make_df(spark, "zones", [zone("new", 1, box(0, 0))]), table
        )
        assert collect_sorted_tuples(table.read().select("iu_ac", "c_qu")) == [
            ("a", "old"),
            ("b", "new"),
        ]


def test_merge_edition_orders_new_zones_last_and_is_idempotent(spark, tmp_path):
    table = merges.zone_table(spark, str(tmp_path))
    table.write(make_df(spark, "zones", [zone("a", 40, None), zone("b", 7, None)]))
    body = "c_qu;l_qu;c_ar;geom;geom_x_y\nz;;;;\nb;Renamed;;;\ny;;;;"
    edition = build_zone_edition(
        DownloadBatch.of_zones(make_df(spark, "zone_exports", [make_download(1, body)]))
    )
    for outcomes in (
        ["kept", "updated", "inserted", "inserted"],
        ["kept", *["unchanged"] * 3],
    ):
        assert [
            row[-1]
            for row in collect_sorted_tuples(merges.merge_edition(edition, table))
        ] == outcomes
        assert collect_sorted_tuples(table.read().select("zone_ord", "c_qu")) == [
            (7, "b"),
            (40, "a"),
            (41, "z"),
            (42, "y"),
        ]
