"""Test that commits are atomic, rewrite only affected partitions and preserve earlier snapshots."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support.tables import sorted_tuples
from tillworks import Warehouse
from tillworks.session import ScratchDirectory, run_in_parallel, get_shared_dir, stage
from tillworks.sources.partitions import IDS_PER_BLOCK
from tillworks.sources.warehouse import (
    ProgressMarker,
    append,
    replace,
    overwrite_dates,
    upsert,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def create_key_value_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS pairs(k, v)")


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_append_upsert_and_replace_apply_in_sequence(spark, warehouse):
    warehouse.commit({"t": append(create_key_value_df(spark, (1, "a"), (2, "b")))})
    warehouse.commit({"t": append(create_key_value_df(spark, (3, "c")))})
    warehouse.commit({"t": upsert(create_key_value_df(spark, (2, "B"), (4, "d")), "k")})
    snapshot_df = reopen_warehouse(warehouse).read("t")
    warehouse.commit({"t": replace(create_key_value_df(spark, (9, "z")))})
    assert sorted_tuples(snapshot_df) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert sorted_tuples(reopen_warehouse(warehouse).read("t")) == [(9, "z")]


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, warehouse):
    def build_order_upsert(*rows):
        return {
            "order_headers": upsert(
                create_key_value_df(spark, *rows).toDF("order_id", "status"), "order_id"
            )
        }

    recent_id = IDS_PER_BLOCK
    warehouse.commit(
        build_order_upsert((1, "old"), (recent_id, "old"), (recent_id + 1, "old"))
    )
    dirs_before = set(warehouse.folders("order_headers"))
    warehouse.commit(build_order_upsert((recent_id, "new"), (recent_id + 2, "new")))

    dirs_after = reopen_warehouse(warehouse).folders("order_headers")
    (unchanged_dir,), (_,) = (
        dirs_before & set(dirs_after),
        set(dirs_after) - dirs_before,
    )
    assert sorted_tuples(spark.read.parquet(unchanged_dir), "order_id") == [(1,)]
    assert sorted_tuples(spark.read.parquet(*dirs_after), "order_id", "status") == [
        (1, "old"),
        (recent_id, "new"),
        (recent_id + 1, "old"),
        (recent_id + 2, "new"),
    ]


def test_upsert_distributes_skewed_order_lines_across_tasks(spark, warehouse):
    lines_df = spark.range(40).selectExpr(
        f"id * {IDS_PER_BLOCK} AS order_line_id", "1 AS order_id"
    )
    for _ in range(2):
        warehouse.commit({"order_lines": upsert(lines_df, "order_line_id")})
    stored_df = warehouse.read("order_lines")
    assert stored_df.count() == 40 and len(stored_df.inputFiles()) > 1


def test_row_counts_and_max_ids_are_recorded_on_write(spark, warehouse, monkeypatch):
    df = create_key_value_df(spark, (-7, "a"), (-3, "b")).selectExpr(
        "bigint(k) AS k", "v"
    )
    assert warehouse.last_id("t") == 0
    assert warehouse.commit({"t": append(df), "u": append(df.limit(0))}).counts == {
        "t": 2,
        "u": 0,
    }
    warehouse.commit({"t": lambda: append(df.where("k < -5"))})
    monkeypatch.delattr(Warehouse, "read")
    assert reopen_warehouse(warehouse).last_id("t", "u") == -3
    warehouse.commit({"t": replace(df.where("k < -5"))})
    assert warehouse.last_id("t") == -7


DAYS = [date(2020, 5, 31), date(2021, 6, 1), date(2021, 6, 2), date(2021, 6, 3)]


def restate_last_two_days(spark, warehouse, table, date_column):
    """Overwrite the last two days, emptying the final one; return each day's files before and after."""

    def list_files_by_day():
        return [set(warehouse.read(table, [day]).inputFiles()) for day in DAYS]

    old_df = spark.createDataFrame(
        [(day, "old") for day in DAYS * 5], f"{date_column} date, v string"
    )
    warehouse.commit({table: replace(old_df)})
    files_before = list_files_by_day()
    new_df = old_df.where(col(date_column) != DAYS[3]).withColumn("v", lit("new"))
    written_df = warehouse.commit({table: overwrite_dates(new_df, DAYS[2:])})[table]
    assert sorted_tuples(written_df) == [(DAYS[2], "new")] * 5
    assert sorted_tuples(warehouse.read(table)) == sorted(
        [*zip(DAYS, ["old", "old", "new"])] * 5
    )
    assert sorted_tuples(warehouse.read(table, DAYS[1:2])) == [(DAYS[1], "old")] * 5
    return files_before, list_files_by_day()


def test_overwrite_dates_preserves_other_daily_partitions_with_one_file_each(
    spark, warehouse
):
    before, after = restate_last_two_days(
        spark, warehouse, "daily_sales", "summary_date"
    )
    assert list(map(len, before)) == [1, 1, 1, 1] and list(map(len, after)) == [
        1,
        1,
        1,
        0,
    ]
    assert after[:2] == before[:2] and after[2] != before[2]


def test_overwrite_dates_preserves_other_yearly_partitions_of_small_table(
    spark, warehouse
):
    before, after = restate_last_two_days(
        spark, warehouse, "reconciliations", "recon_date"
    )
    assert after[0] == before[0]


def test_incremental_read_returns_rows_added_after_commit(spark, warehouse):
    warehouse.commit({"t": append(create_key_value_df(spark, (1, "a")))})
    last_commit = warehouse.commits
    assert warehouse.read("t", after=last_commit).isEmpty()
    warehouse.commit({"t": append(create_key_value_df(spark, (2, "b")))})
    assert sorted_tuples(reopen_warehouse(warehouse).read("t", after=last_commit)) == [
        (2, "b")
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("k")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.commit(
            {
                "good": append(create_key_value_df(spark, (1, "a"))),
                "bad": append(failing_df),
            }
        )
    assert not warehouse.has("good") and not reopen_warehouse(warehouse).has("good")


def test_transaction_is_visible_to_other_readers_only_after_completion(
    spark, warehouse
):
    with pytest.raises(ZeroDivisionError), warehouse.together():
        warehouse.commit({"step": ProgressMarker(1)})
        raise ZeroDivisionError
    assert warehouse.mark("step") is None

    with warehouse.together():
        warehouse.commit({"t": append(create_key_value_df(spark, (1, "a")))})
        warehouse.commit({"step": ProgressMarker(2)})
        assert warehouse.has("t") and not reopen_warehouse(warehouse).has("t")
    assert (
        reopen_warehouse(warehouse).has("t")
        and reopen_warehouse(warehouse).mark("step") == 2
    )


def test_commit_from_stale_writer_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit({"step": ProgressMarker(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"step": ProgressMarker(2)})


def test_declared_tables_start_empty_and_unknown_tables_raise(warehouse):
    assert warehouse.read("journals").isEmpty()
    with pytest.raises(KeyError):
        warehouse.read("customer_ltv")


def test_scratch_release_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1))
    with ScratchDirectory(spark) as scratch:
        inner_dfs = run_in_parallel(
            spark, lambda: stage(outer_df), lambda: stage(outer_df)
        )
    staged_dfs = [outer_df, *inner_dfs, stage(outer_df)]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in staged_dfs]
    scratch.release()
    assert [file.exists() for file in files] == [True, False, False, True]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
