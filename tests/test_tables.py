import itertools
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df, rows
from tillworks.session import default_settings
from tillworks.sources.files import Location
from tillworks.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tillworks.sources.tables import KeyedTable, Outputs, Table

# Synthetic strings that exercise serialization edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "N/A",
    "a\r\nb",
    "\r",
    "\n",
    '"',
    '""',
    "\\",
    'a\\"',
    "\0",
    "#x",
    ",",
    "😀",
    "x" * 50_000,
]


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('stopped'), id) AS id"
    )


def add_up(table):
    return table.groupBy("key").agg(F.sum("n").alias("n"))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(' \t\r\n",\\#') | st.characters(codec="utf-8")),
        min_size=20,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    data = [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS + texts)]
    assert_rows_equal(
        Outputs(spark).publish(
            "texts", create_df(spark, "a string, n int, b string", data), "csv"
        ),
        data,
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_numeric_and_temporal_values(spark, file_format):
    schema = "n bigint, x double, money decimal(38,4), day date, moment timestamp_ntz, flag boolean"
    data = [
        (
            2**63 - 1,
            0.1 + 0.2,
            "-12345678901234567890.0001",
            "1500-01-01",
            "2024-09-29 02:30:00.000001",
            True,
        )
    ]
    df = create_df(spark, schema, [*data, (None,) * 6])
    assert rows(Outputs(spark).publish("typed", df, file_format)) == rows(df)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        Table(spark, tmp_path).replace(create_failing_df(spark))
    assert rows(Table(spark, tmp_path).read()) == [(0,), (1,), (2,)]


def test_replace_does_not_delete_files_from_other_runs(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    (tmp_path / "_notes.txt").write_text("kept")
    table = Table(spark, tmp_path)
    for size in (2, 3, 4, 5):
        table.replace(spark.range(size))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(str(tmp_path)))
        == rows(spark.range(5))
    )
    backup_dirs = [
        Path(folder.removeprefix("file:"), "old")
        for folder in table.superseded_folders()
    ]
    (first_backup,) = [path for path in backup_dirs if any(path.iterdir())]
    assert (
        rows(spark.read.parquet(str(first_backup))) == [(0,)]
        and (first_backup / "_notes.txt").exists()
    )


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match=tmp_path.name):
        Table(spark, tmp_path).replace(spark.range(1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("renames", range(4))
@pytest.mark.parametrize("whole", [True, False], ids=["table", "partitions"])
def test_commit_interrupted_between_renames_completes_on_next_access(
    spark, tmp_path, renames, whole
):
    old_df, new_df = (
        spark.range(2).selectExpr("string(id) AS month", f"{n} AS n") for n in (1, 2)
    )
    table = Table(spark, tmp_path).replace(old_df, "month")
    original_move = Location.move_to
    move_counter = itertools.count()
    with pytest.MonkeyPatch.context() as patch, suppress(ZeroDivisionError):
        patch.setattr(
            Location,
            "move_to",
            lambda *args: (
                original_move(*args) if next(move_counter) < renames else 1 / 0
            ),
        )
        (
            table.replace(new_df, "month")
            if whole
            else table.replace_partitions(new_df, "month", ["0", "1"])
        )
    assert rows(Table(spark, tmp_path).read()) == rows(new_df)
    assert rows(spark.read.parquet(str(tmp_path))) == [(2, 0), (2, 1)]


def test_withdrawn_table_does_not_exist_until_rewritten(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    Table(spark, tmp_path).withdraw()
    assert not Table(spark, tmp_path).exists() and not tmp_path.exists()
    assert Table(spark, tmp_path).replace(spark.range(2)).read().count() == 2


def test_reading_missing_table_raises_error_with_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        Table(spark, tmp_path).read()


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in (0, 1, 1, 0, 2):
        Table(spark, tmp_path).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(Table(spark, tmp_path).read()) == [(0,), (1,), (2,)]


def test_appended_files_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "max_appends", 3)
    with default_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        for batch_id in range(9):
            table = Table(spark, tmp_path).append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(9)])
    assert len(table.read().inputFiles()) == 2


def test_partitions_are_replaced_selectively_and_pruned_on_read(spark, tmp_path):
    schema = "month string, n int"
    table = Table(spark, tmp_path).replace(
        create_df(spark, schema, [("01", 1), ("02", 2), ("03", 3), (None, 4)]), "month"
    )
    original_files = set(table.read().inputFiles())
    table.replace_partitions(
        create_df(spark, schema, [("02", 20)]), "month", ["02", "03"]
    )
    assert_rows_equal(table.read(), [("01", 1), ("02", 20), (None, 4)])
    assert len(original_files & set(table.read().inputFiles())) == 2
    plan = (
        table.read()
        .filter("month = '01'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(month" in plan


@pytest.mark.parametrize(
    "rewrite_below_bytes", [0, 2**30], ids=["deferred", "rewritten"]
)
def test_deferred_and_rewritten_upserts_give_same_result(
    spark, tmp_path, rewrite_below_bytes
):
    table = KeyedTable(
        spark, tmp_path, ["key"], add_up, rewrite_below_bytes, max_pending=2
    )
    table.replace(spark.range(50_000).selectExpr("nullif(id, 0) AS key", "1L AS n"))
    updates = create_df(
        spark, "key bigint, n bigint", [(None, 10), (1, 10), (1, 10), (-1, 10)]
    )
    dir_counts = []
    for num_applied, batch_id in zip((1, 2, 2, 3), (0, 1, 1, 2)):
        table.merge(updates, batch_id)
        expected = [
            (None, 1 + 10 * num_applied),
            (1, 1 + 20 * num_applied),
            (-1, 10 * num_applied),
        ]
        assert_rows_equal(table.read().filter("n > 1"), expected)
        assert_rows_equal(table.rows_for(updates), expected)
        assert table.read().count() == 50_001
        dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert dir_counts == ([1, 1, 1, 1] if rewrite_below_bytes else [2, 3, 3, 1])
    assert rows(table.merge(updates).fold().read()) == rows(
        spark.read.parquet(str(tmp_path))
    )


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        assert materialize(outer_df) is outer_df
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
