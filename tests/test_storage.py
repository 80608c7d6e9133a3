"""CSV files round-trip arbitrary text, and intermediate results are written to the shared folder."""

import itertools
from types import SimpleNamespace

import pytest

from roadtide.session import (
    checkpoint,
    new_workspace,
    get_shared_folder,
    drop_size_estimates,
)
from roadtide.sources.csv_files import read_csv, write_csv
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("separator", [";", ","])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, separator):
    special_chars = 'a"\\\n\r ;,\0#\ufeff'
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(1, 5)
            for chars in itertools.product(special_chars, repeat=n)
        ),
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df, f"{tmp_path}/texts", separator)
    assert_same_rows(read_csv(spark, f"{tmp_path}/texts", separator), df)


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("iu_ac;k\na;1\n")
    (tmp_path / "two.csv").write_text("k;iu_ac\n2;b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def make_fake_cluster_session(conf):
    """Return a stub of a SparkSession running on a cluster. Its addresses are fictitious."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_workspace(configured_session, "trial").startswith(
        "hdfs:///shared/trial-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df = spark.range(3)
    for _ in range(6):
        df = drop_size_estimates(checkpoint(df.join(df, "id")))
    assert df.count() == 3
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2**64
    )
