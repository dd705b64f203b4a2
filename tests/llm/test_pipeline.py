from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns, words
from tests.support import make_dataframe, rows
from tonemill.llm import bpe, queries
from tonemill.runtime import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, folder):
    # Low-quality texts are deliberately corrupted prose. The rules catch the added symbols; only the classifier catches the substituted letters.
    corruptions = {
        0: lambda text: text.replace(" ", "$$$ "),
        1: lambda text: text.replace("t", "q").replace("n", "z"),
    }
    texts = [corruptions.get(n % 10, str)(prose(n, 80)) for n in range(200)] + [
        *EDGE_CASE_TEXTS[:-1],
        prose(2, 80),
    ]
    records = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    conflicting_columns = [
        "kept",
        "quality_score",
        "fingerprint",
        "size",
        "position",
        "document",
    ]
    with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, [*records, records[5]]),
        conflicting_columns,
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 10 not in corruptions)) for n in range(200)]
    make_dataframe(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )

    results = [queries.read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, rule_filtered, classified, deduplicated, mixed, encoded = (
        Counter(doc_id for (doc_id,) in rows(df, "doc_id")) for df in results
    )
    clean_ids = {n for n in range(200) if n % 10 not in corruptions}
    duplicate_id = len(texts) - 1
    assert set(rule_filtered) == {n for n in range(200) if n % 10} | {duplicate_id}
    assert set(classified) == clean_ids | {duplicate_id}
    assert deduplicated == Counter(clean_ids)
    assert set(mixed) < clean_ids and max(mixed.values()) in (2, 3) and encoded == mixed
    words_per_source = Counter(
        source
        for source, text in rows(results[4], "source", "text")
        for _ in words(text)
    )
    assert all(
        abs(words_per_source[name] - weight * 80 * len(clean_ids) / 8) <= 40
        for name, weight in (("a", 5), ("b", 2), (None, 1))
    )
    ordered_ids = [
        row.doc_id
        for row in corpus_pipeline.mix_sources(spark, results[3], folder).collect()
    ]
    assert rows(results[5], "step", "doc_id") == list(enumerate(ordered_ids, 1))
    decoded_df = bpe.decode(results[5], queries.read_vocabulary())
    assert all(
        content.decode() == texts[doc_id]
        for doc_id, content in rows(decoded_df, "doc_id", "decoded")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stage):
    records = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [records[-1], (None, prose(1), None, None, None)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, records),
        ["step", "n_tokens", "token_ids", "key", "id"],
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_dataframe(
        spark, "doc_id bigint, quality int", [(0, 1), (None, None)]
    ).write.parquet(f"{folder}/labels.parquet")
    result_df = materialize(
        stage(spark, queries.read_table(spark, folder, "documents"), folder), name
    )
    all_ids = [doc_id for doc_id, *_ in records]
    expected = {
        "quality_rules": [11, 11, None],
        "simhash_near_dedup": [0, *range(3, 12), None],
        "mix_sources": all_ids[3:],
    }
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == expected.get(
        name, all_ids
    )
    if name == "byte_bpe":
        assert rows(result_df, "step") == list(zip(range(1, 15))) and rows(
            result_df, "n_tokens"
        )[:2] == [(0,), (0,)]
    else:
        assert set(rows(result_df)) <= set(rows(docs_df))


def test_handles_empty_corpus(spark, folder):
    make_dataframe(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_dataframe(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{folder}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "step",
        "n_tokens",
        "token_ids",
    ]
    assert result_df.count() == 0
