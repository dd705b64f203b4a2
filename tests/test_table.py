from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOW,
    day,
    make_dataframe,
    rows,
    stopped_at_commit,
    write_parquet,
)
from tonemill.errors import CommitConflict, DataError
from tonemill.sources.schemas import STAGING, TableSpec, fields
from tonemill.sources.table import Table, with_defaults
from tonemill.sources.versioned import VersionedFolder

SPEC = TableSpec(
    fields(id="bigint", at="timestamp_ntz", value="string"),
    key=("id",),
    day_column="at",
)
RECORDS = [(1, day(1), "a"), (2, day(2), "b"), (3, day(2, 23), None), (4, day(3), "d")]


@pytest.fixture
def table(spark, folder):
    table = Table(spark, f"{folder}/table", SPEC)
    table.overwrite(make_dataframe(spark, SPEC, RECORDS))
    return table


def get_unchanged_partitions(table, before):
    return [
        segment.partition
        for segment in table.snapshot().segments
        if segment in before.segments
    ]


def test_new_table_is_empty(spark, folder):
    table = Table(spark, folder, SPEC)
    assert not table.exists()
    assert (
        table.read().columns,
        table.read().count(),
        table.folder.obsolete_folders(),
    ) == (SPEC.columns, 0, [])


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    before = table.snapshot()
    snapshot_df = table.read()
    table.upsert(
        make_dataframe(spark, SPEC, [(2, day(5), "moved"), (9, day(1), "new")])
    )
    assert rows(table.read(), "id", "value") == [
        (1, "a"),
        (2, "moved"),
        (3, None),
        (4, "d"),
        (9, "new"),
    ]
    assert get_unchanged_partitions(table, before) == ["2024-01-01", "2024-01-03"]
    assert rows(snapshot_df) == RECORDS
    assert [path[-10:] for path in table.folder.obsolete_folders(timedelta(0))] == [
        "2024-01-02"
    ]
    assert table.folder.obsolete_folders() == []


def test_failure_before_commit_leaves_table_unchanged(spark, table):
    with stopped_at_commit(table.folder):
        table.upsert(make_dataframe(spark, SPEC, [(2, day(2), "lost")]))
    assert rows(table.read()) == RECORDS


def test_delete_where_keeps_rows_when_predicate_is_null(table):
    table.delete_where(col("value") != "a")
    assert rows(table.read(), "id") == [(1,), (3,)]


def test_expired_partitions_are_dropped_without_rewrite(table):
    before = table.snapshot()
    table.delete_before("at", date(2024, 1, 2))
    assert table.snapshot().segments == before.segments[1:]


def test_read_since_prunes_older_partitions(table):
    recent_df = table.read_since(day(2, 12))
    assert rows(recent_df, "id") == [(3,), (4,)]
    assert not any("2024-01-01" in path for path in recent_df.inputFiles())


def test_read_before_and_read_found_prune_segments(table):
    for pruned_df in (
        table.read_before("at", date(2024, 1, 2)),
        table.read_found(lambda df: df.filter("id = 1")),
    ):
        assert rows(pruned_df) == RECORDS[:1]
        assert len(pruned_df.inputFiles()) == 1


def test_adopted_files_are_never_modified(spark, folder):
    source_path = Path(write_parquet(f"{folder}/old.parquet", SPEC, RECORDS))
    original_bytes = source_path.read_bytes()
    table = Table(spark, f"{folder}/table", SPEC).adopt(str(source_path))
    table.delete_before("at", date(2024, 1, 3))
    assert rows(table.read()) == RECORDS[3:]
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(CommitConflict):
        table.adopt(str(source_path))


def test_surrogate_keys_are_not_reused_after_delete(spark, table):
    new_df = make_dataframe(
        spark, "at timestamp_ntz", [(day(n),) for n in (4, 4, 5, 6)]
    )
    first_keys = rows(table.insert(new_df, NOW), "id")
    table.delete_where(col("id") > 4)
    second_keys = rows(table.insert(new_df, NOW), "id")
    assert len(set(first_keys + second_keys)) == 8
    assert (4,) < first_keys[0] and first_keys[-1] < second_keys[0]
    table.upsert(make_dataframe(spark, SPEC, [(2**50, day(1), "brought in")]))
    assert rows(table.insert(new_df, NOW), "id")[0] > (2**50,)


def test_multi_task_insert_allocates_compact_key_range(spark, folder):
    table = Table(spark, folder, TableSpec(SPEC.fields, SPEC.key))
    keys = rows(
        table.insert(spark.range(0, 400, 1, 20).selectExpr("'x' AS value"), NOW), "id"
    )
    assert keys == [(key,) for key in range(1, 401)]


def test_conflicting_commit_fails_without_changing_snapshots(table):
    base_snapshot = table.snapshot()
    folder = table.folder
    committed_snapshot = folder.commit(
        base_snapshot, drop=base_snapshot.segments[:1], notes={"bookmark": 1}
    )
    with pytest.raises(CommitConflict):
        folder.commit(base_snapshot, drop=base_snapshot.segments[1:2])
    assert (folder.snapshot(), folder.snapshot(base_snapshot.version)) == (
        committed_snapshot,
        base_snapshot,
    )


def test_snapshot_resolves_latest_version(spark, folder):
    versioned_folder = VersionedFolder(spark, folder)
    for version in range(1, 20):
        assert (
            versioned_folder.commit(
                versioned_folder.snapshot(), notes={"n": version}
            ).version
            == version
        )


def test_compaction_rewrites_only_partitions_over_segment_limit(spark, table):
    table.upsert(make_dataframe(spark, SPEC, [(5, day(3), "e")]))
    before = table.snapshot()
    table.compact(max_segments=1)
    assert len(table.snapshot().segments) == 3
    assert get_unchanged_partitions(table, before) == ["2024-01-01", "2024-01-02"]
    assert rows(table.read()) == [*RECORDS, (5, day(3), "e")]


def test_missing_required_column_without_default_raises(spark):
    with pytest.raises(DataError, match="topic"):
        with_defaults(make_dataframe(spark, "tweet_id bigint", [(1,)]), STAGING, NOW)
