from pyspark.sql.functions import lit

from tests.llm.support import documents
from tests.support import rows
from tonemill.llm.sampling import SampleBounds, sample_by_label

BOUNDS = SampleBounds(rows_per_label=100, bytes_per_label=1_000)


def sampled_texts(spark, texts: list[str]) -> list[str]:
    docs_df = documents(spark, texts).withColumn("label", lit("only"))
    return [
        text for (text,) in rows(sample_by_label(docs_df, docs_df, BOUNDS, 1), "text")
    ]


def test_very_long_texts_do_not_displace_short_texts(spark):
    assert sampled_texts(spark, ["short", "x" * 990] * 20) == ["short"] * 20


def test_very_long_texts_fill_remaining_byte_budget(spark):
    assert (
        sampled_texts(spark, ["short", "x" * 400] * 20)
        == ["short"] * 20 + ["x" * 400] * 2
    )
