"""Test stored tables and scratch space."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from shipgauge.runtime import (
    checkpoint,
    cleanup_scratch,
    new_scratch_path,
    checkpoint_to_parquet,
    get_shared_dir,
    create_small_df,
    temporary_table,
)
from shipgauge.sources.files import Location
from shipgauge.sources.landing import land_responses, read_landed
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import read_table
from tests.comparison import assert_same_rows, normalized_rows


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    table.append(spark.range(5, 6))
    assert normalized_rows(snapshot_df) == [(0,), (1,)]
    assert normalized_rows(table.read()) == [(1,), (5,)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "table_version=1"
    ]


def test_failed_write_is_not_visible_and_can_be_retried(spark, warehouse, break_once):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="task failure"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "task failure").isNull())
        )
    break_once("numbers")
    with pytest.raises(OSError):
        table.replace(spark.range(3), "load")
    assert table.read().count() == 1
    assert table.replace(spark.range(3), "load")
    assert table.read().count() == 3


def test_append_is_idempotent_for_arbitrary_batch_ids(spark, warehouse):
    table = warehouse.table("numbers")
    batch_ids = ["2025-01-01T06:00/a b", "x", "2025-01-01T06:00/a b"]
    assert [table.append(spark.range(1), batch_id) for batch_id in batch_ids] == [
        True,
        True,
        False,
    ]
    assert table.read().count() == 2


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("missing").read()


def test_upserts_are_visible_to_new_readers_after_compaction_and_replay(spark, out_dir):
    table = StoredTable(spark, out_dir, compact_after=3)
    batches = {
        "1": [(None, 1), (1, 1)],
        "2": [(2, 2)],
        "3": [(None, 0)],
        "4": [(2, None)],
    }
    for batch_id in [*batches, "1"]:
        table.upsert(
            create_small_df(spark, batches[batch_id], "key int, value int"),
            ["key"],
            batch_id,
        )
    assert normalized_rows(StoredTable(spark, out_dir).read()) == [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    assert len(table.obsolete_folders()) == 3


def test_replace_keys_deletes_only_older_rows_for_those_keys(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(4))
    table.replace_keys(spark.range(1, 3), spark.range(2, 3))
    assert normalized_rows(warehouse.table("numbers").read()) == [(0,), (2,), (3,)]
    table.append(spark.range(1, 2))
    assert normalized_rows(warehouse.table("numbers").read()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_filesystem_calls_per_batch_do_not_grow_with_history(
    spark, out_dir, monkeypatch
):
    table = StoredTable(spark, out_dir, compact_after=3)
    call_costs = []
    batch_costs = []

    def track_calls(method):
        def wrapper(location: Location):
            result = method(location)
            call_costs.append(1 + len(result) if isinstance(result, list) else 1)
            return result

        return wrapper

    for method_name in ("exists", "names", "read"):
        monkeypatch.setattr(
            Location, method_name, track_calls(getattr(Location, method_name))
        )
    for batch_number in range(14):
        call_costs.clear()
        table.append(
            spark.range(batch_number, batch_number + 1, 1, 1), f"batch-{batch_number}"
        )
        batch_costs.append(sum(call_costs))
    assert batch_costs[13] == batch_costs[1]
    assert len(table.manifest().versions) == 4
    reopened = StoredTable(spark, out_dir)
    assert normalized_rows(reopened.read()) == list(zip(range(14)))
    assert reopened.has_batch("batch-0") and not reopened.has_batch("batch-14")


def test_stored_table_is_readable_by_downstream_jobs(spark, tiny_dir, warehouse):
    issues_df = read_table(spark, tiny_dir, "raw_issues").filter("comments > 1")
    warehouse.store("raw_issues", issues_df)
    assert_same_rows(read_table(spark, warehouse.root, "raw_issues"), issues_df)


def test_landed_responses_round_trip(spark, any_dir, out_dir):
    responses_df = read_table(spark, any_dir, "api_pages")
    land_responses(responses_df, out_dir)
    assert_same_rows(
        read_landed(spark, out_dir).select(*responses_df.columns), responses_df
    )


def test_scratch_paths_are_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(get_shared_dir(spark))
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert checkpoint(spark.range(3)).count() == 3
    assert Path(get_shared_dir(spark)).name in spark.sparkContext.getCheckpointDir()


def test_cleanup_removes_only_scratch_data(spark, warehouse):
    def get_exists_flags(files: list[str]) -> set[bool]:
        return {Location(spark, path).exists() for path in files}

    stored_files = warehouse.store("numbers", spark.range(1)).inputFiles()
    scratch_files = checkpoint_to_parquet(spark.range(1)).inputFiles()
    with temporary_table(spark.range(1)) as temp_df:
        temp_files = temp_df.inputFiles()
    assert (get_exists_flags(temp_files), get_exists_flags(scratch_files)) == (
        {False},
        {True},
    )
    cleanup_scratch(spark)
    assert get_exists_flags(scratch_files) == {False}
    assert get_exists_flags([*stored_files, get_shared_dir(spark)]) == {True}


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, out_dir):
    def make_df(*pairs):
        return create_small_df(spark, pairs, "key long, value string")

    def make_large_df(num_rows: int):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id key", "md5(string(id)) value"
        )

    table = StoredTable(spark, out_dir, compact_after=3)
    table.replace(make_large_df(5000).union(make_df((None, "old"))))
    expected = dict(table.read().collect())
    table.upsert(make_df((1, "a"), (None, "new")), ["key"])
    table.append(make_df((-1, "added"), (-2, "added")))
    table.replace_keys(make_df((2, ""), (3, ""), (-2, "")).select("key"), make_df())
    table.upsert(make_df((1, "b")), ["key"])
    table.upsert(make_df((3, "back")), ["key"])
    table.replace_keys(
        make_df((1, ""), (4, "")).select("key"), make_df((4, "c")), batch="last"
    )

    expected.update({None: "new", -1: "added", 3: "back", 4: "c"})
    del expected[1], expected[2]
    reopened = StoredTable(spark, out_dir)
    base, *deltas = reopened.manifest().versions
    assert (
        base.number == 1
        and len(deltas) < table.compact_after
        and reopened.has_batch("last")
    )
    assert Counter(map(tuple, reopened.read().collect())) == Counter(expected.items())

    table.upsert(make_large_df(6000), ["key"])
    table.upsert(make_df((1, "d")), ["key"])
    assert base not in table.manifest().versions and table.read().count() == 6002
