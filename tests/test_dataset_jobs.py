import json
import math
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import NOW, make_dataframe, post, rows, run_sql, stopped_at_commit
from tonemill.errors import DataError
from tonemill.functions.cleaning import clean_strict
from tonemill.functions.labels import CLASS_NAMES
from tonemill.operators import encoding
from tonemill.operators.datasets import SETS
from tonemill.operators.encoding import END, PAD, START, UNKNOWN
from tonemill.plans import datasets as jobs
from tonemill.queries import datasets as queries
from tonemill.queries.inputs import Export
from tonemill.sources.csv_files import CsvExport
from tonemill.sources.dataset_files import PublishedDatasets
from tonemill.sources.schemas import LABELER_ANSWERS, STAGING
from tonemill.sources.table import Table


def test_failed_or_interrupted_build_preserves_published_datasets(spark, folder):
    # The labeler responses are synthetic.
    answers = [
        (n, n, NOW, json.dumps({"sentiment": CLASS_NAMES[n % 3]})) for n in range(15)
    ]
    posts = [post(n, f"text {n}") for n in range(17)]
    published_datasets = PublishedDatasets(spark, folder)

    def build(num_posts, now=NOW):
        return jobs.build_training_set(
            published_datasets,
            make_dataframe(spark, STAGING, posts[:num_posts]),
            make_dataframe(spark, LABELER_ANSWERS, answers),
            now,
        )

    result = build(17)
    assert result.unlabeled_posts == 2
    assert result.label_counts == {
        "train": dict.fromkeys(CLASS_NAMES, 4),
        "test": dict.fromkeys(CLASS_NAMES, 1),
    }
    with pytest.raises(DataError, match="fewer than two"):
        build(5)
    with pytest.raises(DataError, match="no pending post"):
        build(17, NOW + timedelta(days=30))
    with stopped_at_commit(published_datasets.folder):
        build(12)
    assert rows(published_datasets.read()) == rows(
        result.examples, "dataset", "text", "sentiment"
    )


def test_encoded_posts_match_source_tokens(spark, odd_dir):
    labeled_posts = {
        key: (text, label)
        for key, text, label in run_sql(odd_dir, queries.LABELED_PENDING_SQL)[1]
    }
    encoded_rows = rows(queries.encoded_dataset_build(spark, odd_dir))
    assert [row[0] for row in encoded_rows] == sorted(labeled_posts)
    assert Counter(row[1] for row in encoded_rows)["test"] == math.ceil(
        len(encoded_rows) / 5
    )
    word_id_pairs = set()
    for key, dataset, class_index, input_ids, mask in encoded_rows:
        words = re.findall(r"[^\W_]+", labeled_posts[key][0].lower())[:126]
        assert CLASS_NAMES[class_index] == labeled_posts[key][1]
        assert (input_ids[0], input_ids[len(words) + 1 :]) == (
            START,
            [END] + [PAD] * (126 - len(words)),
        )
        assert mask == [int(token_id != PAD) for token_id in input_ids]
        assert dataset == "test" or UNKNOWN not in input_ids
        word_id_pairs |= {
            pair for pair in zip(words, input_ids[1:]) if pair[1] != UNKNOWN
        }
    assert (
        len(word_id_pairs)
        == len({word for word, _ in word_id_pairs})
        == len({token_id for _, token_id in word_id_pairs})
    )


@pytest.mark.parametrize(
    "candidates", [encoding.MERGED_CANDIDATES, 0], ids=["few tasks", "many tasks"]
)
def test_vocabulary_keeps_most_frequent_train_tokens(
    spark, folder, monkeypatch, candidates
):
    monkeypatch.setattr(encoding, "MERGED_CANDIDATES", candidates)
    examples_df = make_dataframe(
        spark,
        "dataset string, text string",
        [("train", "c B b a"), ("test", "z z z c a"), ("test", "!")],
    )
    vocabulary = Table(spark, folder, jobs.VOCABULARY)
    encoded_df = jobs.encode_sets(vocabulary, examples_df, length=6, vocabulary_size=2)
    assert rows(vocabulary.read()) == [("a", 5, 1), ("b", 4, 2)]
    assert rows(encoded_df, "input_ids") == [
        ([2, 1, 1, 1, 1, 3],),
        ([2, 1, 4, 4, 5, 3],),
        ([2, 3, 0, 0, 0, 0],),
    ]


def test_csv_export_matches_returned_rows(spark, odd_dir, folder):
    labeled_df = Export(spark, odd_dir).labeled()
    export = CsvExport(spark, folder)
    exported_df = jobs.export_csv_sets(export, labeled_df)
    expected_df = labeled_df.dropna().select(
        "example_id", clean_strict(col("text")), "sentiment"
    )
    assert rows(exported_df.drop("new_dataset")) == rows(expected_df)
    assert exported_df.filter("new_dataset = 'test'").count() == math.ceil(
        expected_df.count() / 5
    )
    for split in SETS:
        for prefix, column in (("X", "text"), ("y", "sentiment")):
            written_df = export.read(
                f"{prefix}_{split}", f"example_id bigint, {column} string"
            )
            assert rows(written_df) == rows(
                exported_df.filter(col("new_dataset") == split), "example_id", column
            )
