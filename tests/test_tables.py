"""Tests for publishing, overwriting, appending to and reading tables."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from tapewise.session import shared_folder, work_folder
from tapewise.sources import tables
from tapewise.streaming.keyed_table import KeyedTable
from tests.helpers import make_bars, day, make_df, collect_sorted_rows


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
def test_round_trip_preserves_edge_case_values(spark, output, format):
    texts = [
        "",
        None,
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "null",
        "#x",
        "Économie",
    ]
    df = make_df(
        spark,
        [(text, 0.1 + i / 3, day(i)) for i, text in enumerate(texts)],
        "t STRING, x DOUBLE, d DATE",
    )
    tables.save_table(df, output, format)
    assert collect_sorted_rows(tables.load_table(spark, output)) == collect_sorted_rows(
        df
    )


def test_failed_write_preserves_previous_version(spark, output):
    first_version_path = tables.save_table(spark.range(3), output)
    with pytest.raises(Exception, match="stopped"):
        tables.save_table(
            spark.range(0, 4, 1, 2).selectExpr(
                "if(id < 3, id, raise_error('stopped')) AS id"
            ),
            output,
        )
    assert tables.load_table(spark, output).count() == 3
    assert tables.superseded_versions(spark, output) == []
    doubled_df = tables.publish(
        tables.load_table(spark, output).selectExpr("id * 2 AS id"), output
    )
    assert (
        collect_sorted_rows(doubled_df)
        == collect_sorted_rows(tables.load_table(spark, output))
        == [(0,), (2,), (4,)]
    )
    assert tables.superseded_versions(spark, output) == [
        first_version_path,
        f"{output}/v000002",
    ]


def test_save_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    tables.save_table(spark.range(0), str(tmp_path))
    assert tables.load_table(spark, str(tmp_path)).dtypes == [("id", "bigint")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_missing_table_raises_descriptive_error(spark, output):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        tables.load_table(spark, output)


def test_missing_split_raises_descriptive_error(spark, output):
    test_split_df = make_bars(spark, [1]).selectExpr("*", "'test' AS split")
    tables.save_table(test_split_df, output, partitions={"split": ["test"]})
    with pytest.raises(FileNotFoundError, match="The train table"):
        tables.load_splits(spark, output)
    tables.save_splits(test_split_df, output)
    assert [
        tables.load_splits(spark, output, split).count()
        for split in ("train", "test", None)
    ] == [0, 1, 1]


def test_load_table_reads_plain_csv_with_explicit_schema(spark, tmp_path):
    (tmp_path / "metrics.csv").write_text("symbol,accuracy\n007,0.5\n")
    metrics_df = tables.load_table(
        spark, f"{tmp_path}/metrics.csv", "symbol STRING, accuracy DOUBLE"
    )
    assert collect_sorted_rows(metrics_df) == [("007", 0.5)]


def test_keyed_table_upserts_deletes_and_compacts(spark, output):
    table = KeyedTable(spark, output, ["key"], compact_after=2)
    for changes in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2)],
        [("b", None)],
        [(None, 3)],
    ):
        table.merge(
            make_df(spark, changes, "key STRING, value INT").coalesce(1),
            present="value IS NOT NULL",
        )
    assert collect_sorted_rows(table.read()) == [("a", 2), (None, 3)]
    assert len(tables.current_versions(spark, output)) == 2


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://cluster"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_work_folders_are_unique_and_under_shared_folder(spark):
    assert Path(work_folder(spark, "x")).is_relative_to(shared_folder(spark))
    assert work_folder(spark, "x") != work_folder(spark, "x")
    assert spark.conf.get("spark.checkpoint.dir", shared_folder(spark)).rstrip(
        "/"
    ) == shared_folder(spark)


def test_column_repeated_across_symbols_compresses_well(spark, output):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(id DIV 5000) AS symbol", "sin(id % 5000) AS market_return"
    )
    (parquet_file,) = Path(tables.save_table(df, output)).glob("*.parquet")
    column_metadata = pq.read_metadata(parquet_file).row_group(0).column(1)
    assert (
        column_metadata.total_compressed_size
        < column_metadata.total_uncompressed_size / 3
    )
