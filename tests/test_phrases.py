"""Compare phrase search with Python's `in` substring check. The posts in FEED are synthetic test data."""

import random
import re

import pytest

from tests.support import day, make_dataframe, rows, run_sql, written_plans
from tonemill.operators import phrases
from tonemill.queries.inputs import Export
from tonemill.sources.schemas import FEED_POSTS

FEED = [
    (1, day(20), "She sells a.b"),
    (1, day(20), "She sells a.b"),
    (2, day(20), "USHERS, ushers"),
    (3, None, "he"),
    (4, day(22), "the Fête  axb 😀"),
    (5, day(23), None),
]


@pytest.fixture
def search(spark):
    def run_search(terms, **kwargs):
        phrases_df = make_dataframe(spark, "phrase string", zip(terms))
        matches_df = phrases.search_phrases(
            make_dataframe(spark, FEED_POSTS, FEED), phrases_df, **kwargs
        )
        return rows(matches_df, "phrase", "result_no", "post_id")

    return run_search


def test_phrases_match_literally_with_overlaps_once_per_post(search):
    actual = search(
        ["HE", "he", "she", "hers", "a.b", "fete", "fête  ", "😀", "", None]
    )
    assert actual == [
        ("a.b", 1, 1),
        ("fête  ", 1, 4),
        *(("he", rank, post_id) for rank, post_id in enumerate([4, 2, 1, 3], 1)),
        ("hers", 1, 2),
        ("she", 1, 2),
        ("she", 2, 1),
        ("😀", 1, 4),
    ]
    assert search([]) == []


def test_search_applies_date_range_and_max_results(search, monkeypatch):
    assert search(["he"], since=day(20), until=day(22)) == [("he", 1, 2), ("he", 2, 1)]
    assert search(["he"], max_results=2) == [("he", 1, 4), ("he", 2, 2)]
    monkeypatch.setattr(phrases, "_WINDOW_RESULTS", 1)
    assert search(["he"], max_results=2) == [("he", 1, 4), ("he", 2, 2)]
    with pytest.raises(ValueError, match="at least one"):
        search(["he"], max_results=0)


def test_search_with_multiple_automata_matches_naive_substring_search(
    spark, data_dir, monkeypatch
):
    posts_sql = "SELECT DISTINCT * FROM feed_posts WHERE text <> '' ORDER BY created_at DESC NULLS LAST, post_id DESC"
    posts = [
        (post_id, text.lower()) for post_id, _, text in run_sql(data_dir, posts_sql)[1]
    ]
    rng = random.Random(3)
    samples = (
        text[rng.randrange(len(text)) :][: rng.randint(6, 30)]
        for _, text in rng.choices(posts, k=4_000)
    )
    terms = {" ", *(sample for sample in samples if len(sample) > 5)}
    matches = {
        phrase: [post_id for post_id, text in posts if phrase in text]
        for phrase in terms
    }

    monkeypatch.setattr(phrases, "AUTOMATON_BYTES", 25_000)
    feed_df = Export(spark, data_dir).read("feed_posts")
    phrases_df = make_dataframe(spark, "phrase string", zip(terms))
    with written_plans() as plans:
        actual = rows(
            phrases.search_phrases(feed_df, phrases_df),
            "phrase",
            "result_no",
            "post_id",
        )
    assert actual == sorted(
        (phrase, *match)
        for phrase, ids in matches.items()
        for match in enumerate(ids, 1)
    )
    assert len(terms) > 3_000 and sum("ArrowEvalPython" in plan for plan in plans) == 3
    assert not re.search("CartesianProduct|NestedLoopJoin|row_number", "".join(plans))
