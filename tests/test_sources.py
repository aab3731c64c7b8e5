"""Tests for reading with declared schemas and for atomic output writes."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from staycast.sources.schemas import PANEL_SCHEMA, select_fields
from staycast.sources.score_files import read_score_files, write_scores
from staycast.sources.scratch import IterationState, materialize, scratch_path
from staycast.sources.snapshots import bucket_count
from staycast.sources.tables import (
    MissingColumnsError,
    load_panel,
    read_table,
    stream_table,
)
from staycast.sources.versions import (
    current_version,
    new_version,
    obsolete_versions,
    publish_table,
)
from staycast.sources.yearly_table import YearlyTable
from tests.support import add_rows, assert_rows_equal, make_df, stopped_before

SCHEMA = select_fields(PANEL_SCHEMA, ["employee_id", "site_code", "perf_score"])


def test_csv_resolves_columns_by_name_and_reads_codes_as_strings(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(
        'site_code,extra,perf_score,employee_id\n007,x,3.5,1\n"",y,,2\n,z,4,3\n'
    )
    expected = [(1, "007", 3.5), (2, "", None), (3, None, 4.0)]
    assert_rows_equal(load_panel(spark, str(path), SCHEMA, "csv"), expected)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv"])
def test_missing_column_error_includes_column_name(spark, tmp_path, fmt):
    path = str(tmp_path / "panel")
    write_scores(
        make_df(spark, "employee_id bigint, site_code string", [(1, "7")]), path, fmt
    )
    with pytest.raises(MissingColumnsError, match="perf_score"):
        load_panel(spark, path, SCHEMA, fmt)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_only_requested_columns_are_required(spark, tmp_path, read):
    make_df(spark, "site_code string", [("7",)]).write.parquet(
        f"{tmp_path}/sites.parquet"
    )
    assert read(spark, str(tmp_path), "sites", ["site_code"]).columns == ["site_code"]
    with pytest.raises(MissingColumnsError, match="area, site_name"):
        read(spark, str(tmp_path), "sites")


@pytest.mark.parametrize("read", [read_table, stream_table])
@pytest.mark.parametrize("lacking", [0, 1])
def test_required_columns_are_validated_in_every_file(spark, tmp_path, read, lacking):
    full_table = pa.table({"site_code": ["7"], "area": ["north"]})
    for file_index in (0, 1):
        data_dir = add_rows(
            tmp_path / "人事 1",
            sites=full_table.drop(["area"] * (file_index == lacking)),
        )
    assert read(spark, data_dir, "sites", ["site_code"]).columns == ["site_code"]
    with pytest.raises(MissingColumnsError, match="area"):
        read(spark, data_dir, "sites", ["site_code", "area"])


def test_bucket_count_is_capped_at_max_buckets(spark):
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    assert bucket_count(spark, 1000 << 27, 1 << 27) == 1000
    assert bucket_count(spark, 7 * 10**13, 1 << 27) == max_buckets


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState()
    first_df = state.store(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert_rows_equal(state.store(first_df.filter("id > 1")), [(2,)])
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_score_file_round_trip_preserves_codes(spark, tmp_path, fmt):
    # Synthetic codes that CSV readers tend to alter.
    codes = [None, "", " ", '""', "007", " a\t", "a,b", "\\", "\\N", "#", "北"]
    codes += ["a\nb", "a\r\nb", "a\r"]
    rows = [(code, i / 7, 2024 + i % 2) for i, code in enumerate(codes)]
    scores_df = make_df(spark, "site_code string, score double, yr bigint", rows)
    write_scores(scores_df, f"{tmp_path}/scores", fmt, ["yr"])
    assert_rows_equal(
        read_score_files(spark, f"{tmp_path}/scores", scores_df.schema, fmt), rows
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(f).path.startswith(urlparse(checkpoint_dir).path) for f in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark)


def test_readers_see_latest_committed_version(spark, tmp_path):
    root = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        current_version(spark, root)
    publish_table(spark.range(1), root, "numbers")
    with stopped_before("v00000002"), new_version(spark, root) as version:
        version.write("numbers", spark.range(2))
    assert current_version(spark, root).read("numbers").count() == 1

    publish_table(spark.range(3), root, "numbers")
    assert current_version(spark, root).read("numbers").count() == 3
    assert obsolete_versions(spark, root) == [f"{root}/v00000001", f"{root}/v00000002"]
    assert (tmp_path / "notes.txt").exists()


def test_replacing_years_does_not_rewrite_other_partitions(spark, tmp_path):
    table = YearlyTable(spark, str(tmp_path))
    table.replace_years(
        make_df(spark, "yr bigint, n int", [(2020, 1), (2021, 2), (2022, 3)])
    )
    table.replace_years(make_df(spark, "yr bigint, n int", [(2021, 20), (2023, 40)]))
    table.rewrite_years([2021, 2023], lambda df: df.filter(col("n") == 40))
    table.rewrite_years([2022], lambda df: df.limit(0))
    assert_rows_equal(table.read(), [(2020, 1), (2023, 40)])
    assert len(list(Path(tmp_path).glob("*/rows/yr=2020"))) == 1
    assert obsolete_versions(spark, table.root) == [f"{tmp_path}/v00000002"]
