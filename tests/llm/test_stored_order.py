import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import desc

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from tonemill.llm.stored_order import with_step_numbers
from tonemill.runtime import materialize
from tonemill.session import preferring


def test_step_numbers_follow_file_order_regardless_of_sizes_and_splits(spark, folder):
    for part_number, ids in (
        (0, range(1, 3)),
        (7, range(3, 3)),
        (99_999, range(3, 900)),
        (100_000, range(900, 1_000)),
    ):
        table = pa.table({"doc_id": pa.array(ids, pa.int64())})
        pq.write_table(
            table, f"{folder}/part-{part_number:05d}.parquet", row_group_size=100
        )
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        numbered_df = with_step_numbers(spark.read.parquet(folder))
        assert rows(numbered_df, "doc_id", "step") == [(n, n) for n in range(1, 1_000)]
        assert "hashpartitioning" not in physical_plan(numbered_df)


def test_step_numbers_follow_sort_applied_after_scan(spark):
    stored_df = materialize(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), ["step", "file", "offset", "_metadata"]
        ),
        "docs",
    )
    numbered_df = with_step_numbers(stored_df.union(stored_df).orderBy(desc("doc_id")))
    assert rows(numbered_df, "step", "doc_id") == list(
        enumerate(sorted([*range(len(EDGE_CASE_TEXTS))] * 2, reverse=True), 1)
    )
    assert_columns_preserved(numbered_df, ["file", "offset", "_metadata"])
    assert with_step_numbers(documents(spark, [])).collect() == []
