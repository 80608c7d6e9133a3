"""Tests that compaction preserves all rows, skips already compacted partitions, and recovers from interruptions."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadtide.cli import main
from roadtide.plans import compaction, daily
from roadtide.sources.files import Files
from roadtide.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import make_df, reading

SECOND, THIRD, FOURTH = (f"year=2024/month=01/day=0{day}" for day in (2, 3, 4))


@pytest.fixture
def warehouse(spark, tmp_path):
    """A warehouse with three partitions: seven rows in three files, two rows in one file, and nine rows in one file."""
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_id, hours in enumerate([[0] * 3 + [24] * 2 + [48] * 9, [0] * 3, [1]]):
        df = make_df(spark, "readings", [reading("a", hour, 1) for hour in hours])
        daily.add_late_readings(
            df.withColumn("lanes", F.lit("2")) if batch_id == 2 else df,
            warehouse,
            batch_id,
        )
    return warehouse


def list_part_files(warehouse, partition):
    return sorted(Path(warehouse.clean, partition).glob("part-*"))


def test_merges_or_splits_to_minimum_file_count(spark, warehouse):
    expected = warehouse.read_clean().toArrow()
    already_compacted_files = list_part_files(warehouse, THIRD)
    assert compaction.compact(spark, warehouse.clean, rows_per_file=4) == [
        SECOND,
        FOURTH,
    ]
    assert compaction.count_files_per_partition(spark, warehouse.clean) == {
        SECOND: 2,
        THIRD: 1,
        FOURTH: 3,
    }
    assert_same_rows(warehouse.read_clean().select(*expected.column_names), expected)
    assert list_part_files(warehouse, THIRD) == already_compacted_files
    assert compaction.compact(spark, warehouse.clean, rows_per_file=4) == []


def test_failed_write_leaves_files_unchanged_and_restart_succeeds(
    spark, warehouse, monkeypatch
):
    original_files = list_part_files(warehouse, SECOND)
    original_located = compaction._located
    failing_column = F.raise_error("made-up failure").cast("string")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            compaction,
            "_located",
            lambda df: original_located(df).withColumn("k", failing_column),
        )
        compaction.compact(spark, warehouse.clean)
    assert list_part_files(warehouse, SECOND) == original_files
    main(["compact", "--table", warehouse.clean], spark)
    assert (
        len(list_part_files(warehouse, SECOND)) == 1
        and warehouse.read_clean().count() == 18
    )


def interrupt_compaction(warehouse, monkeypatch, after_moves):
    """Run compaction and inject a failure after ``after_moves`` file moves.

    The first move records the batch, the next three move the old files out, and the fifth moves the new file in.
    """
    move_counter, original_move = count(), Files.move

    def move_or_fail(fs, source, target):
        if next(move_counter) == after_moves:
            raise OSError("made-up stop")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Files, "move", move_or_fail)
        compaction.compact(warehouse.spark, warehouse.clean)


@pytest.mark.parametrize("after_moves", [0, 2, 4])
def test_rows_are_read_exactly_once_after_interruption_and_restart(
    spark, warehouse, monkeypatch, after_moves
):
    expected = warehouse.read_clean().toArrow()
    interrupt_compaction(warehouse, monkeypatch, after_moves)
    assert_same_rows(warehouse.read_clean().select(*expected.column_names), expected)
    assert [warehouse.read_clean([date(2024, 1, day)]).count() for day in (2, 3)] == [
        7,
        2,
    ]

    compaction.compact(spark, warehouse.clean)
    assert compaction.count_files_per_partition(spark, warehouse.clean) == {
        SECOND: 1,
        THIRD: 1,
        FOURTH: 1,
    }
    assert spark.read.parquet(warehouse.clean).count() == 18


def test_late_rows_appended_before_restart_cause_no_data_loss(
    spark, warehouse, monkeypatch
):
    interrupt_compaction(warehouse, monkeypatch, after_moves=4)
    daily.add_late_readings(
        make_df(spark, "readings", [reading("b", 2, 1)]), warehouse, "late"
    )
    compaction.compact(spark, warehouse.clean)
    assert (
        len(list_part_files(warehouse, SECOND)) == 1
        and warehouse.read_clean().count() == 19
    )


def test_partition_overwrite_after_interruption_survives_restart(
    spark, warehouse, monkeypatch
):
    interrupt_compaction(warehouse, monkeypatch, after_moves=2)
    warehouse.write_clean(
        daily.with_run_date(make_df(spark, "readings", [reading("b", 2, 1)])),
        [date(2024, 1, 2)],
    )
    compaction.compact(spark, warehouse.clean)
    assert [
        row.iu_ac for row in warehouse.read_clean([date(2024, 1, 2)]).collect()
    ] == ["b"]
