"""Tests for labeller calls. The endpoint, API key and responses are fake; no network requests are made."""

import io
import json
import os
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from functools import partial
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from tests.support import (
    NOW,
    assert_matches_sql,
    day,
    make_dataframe,
    post,
    rows,
    stopped_at_commit,
)
from tonemill.operators.constraints import validate_table
from tonemill.operators.labeling import RemoteLabeler, asking, label_distinct
from tonemill.operators.pacing import (
    CallPolicy,
    RateLimitedCaller,
    ReplayClock,
    retry_after,
)
from tonemill.plans.labeling import REMOTE_POLICY, label_remotely
from tonemill.queries import labeling as queries
from tonemill.sources.chat import ChatLabeler, Reply
from tonemill.sources.schemas import LABELER_ANSWERS, STAGING
from tonemill.sources.table import Table

NO_DELAY_POLICY = CallPolicy(retry_seconds=0)
VALID_RESPONSE = '{"sentiment": "POSITIVE"}'


def assert_rate_limited(calls):
    """Assert that calls start at or after NOW, are at least 4.05 seconds apart, and follow attempt order per post."""
    call_times = [called_at for (called_at,) in rows(calls, "called_at")]
    assert call_times[0] >= NOW and min(
        b - a for a, b in pairwise(call_times)
    ) >= timedelta(seconds=4.05)
    attempts_by_time = [
        (key, attempt)
        for key, _, attempt in rows(calls, "tweet_id", "called_at", "attempt_no")
    ]
    assert attempts_by_time == sorted(attempts_by_time)


@pytest.fixture
def calls(tmp_path):
    """Return the path of a log file to which tasks append one line per call."""
    path = tmp_path / "calls"
    path.touch()
    return path


@pytest.fixture
def note(calls):
    def log_call(line):
        with calls.open("a") as file:
            file.write(f"{line}\n")

    return log_call


@pytest.fixture
def posts(spark):
    return make_dataframe(
        spark,
        "tweet_id bigint, content string",
        enumerate(["viral"] * 30 + ["a", "A", "b", "c", "d"]),
    )


def test_each_distinct_text_is_labeled_once(posts, calls, note):
    def labeler(texts):
        for text in texts:
            note(text)
        return ["positive" if text == "viral" else "NEUTRAL" for text in texts]

    labeled_df = label_distinct(posts, asking(labeler, batch_size=2))
    for _ in range(2):
        assert Counter(rows(labeled_df, "sentiment", "copies")) == {
            ("POSITIVE", 30): 30,
            ("NEUTRAL", 1): 5,
        }
    assert sorted(calls.read_text().split()) == ["A", "a", "b", "c", "d", "viral"]


def test_rate_limit_applies_across_tasks_and_retries(posts, calls, note):
    def flaky_labeler(texts):
        is_first_attempt = f" {texts[0]}\n" not in calls.read_text()
        note(f"{time.time()} {texts[0]}")
        if is_first_attempt:
            raise ConnectionError
        return ["NEUTRAL"]

    start_time = time.time()
    policy = CallPolicy(pause_seconds=0.2, callers=2, retry_seconds=0)
    assert (
        label_distinct(posts, asking(flaky_labeler, policy, batch_size=1)).count() == 35
    )
    call_times = sorted(
        float(line.split()[0]) for line in calls.read_text().splitlines()
    )
    assert len(call_times) == 12
    assert all(
        called_at - start_time >= call_no / 5
        for call_no, called_at in enumerate(call_times, 1)
    )
    assert call_times[-1] - call_times[0] >= 1.9


@pytest.mark.parametrize(
    ("dies", "most_repeated"),
    [(False, 0), (True, 2)],
    ids=["task fails", "worker dies"],
)
def test_task_retry_does_not_repeat_committed_calls(
    spark, calls, note, dies, most_repeated
):
    def labeler(texts):
        if (
            len(calls.read_text().split()) == 11
            and not TaskContext.get().attemptNumber()
        ):
            if dies:
                os._exit(1)
            raise ConnectionError
        note(texts[0])
        return ["NEUTRAL"]

    posts_df = make_dataframe(
        spark, "tweet_id bigint, content string", [(n, f"t{n}") for n in range(20)]
    )
    policy = CallPolicy(pause_seconds=0.001, callers=1, attempts=1, portion=3)
    assert label_distinct(posts_df, asking(labeler, policy, batch_size=1)).count() == 20
    assert len(calls.read_text().split()) == 20 + most_repeated


def test_persisted_journal_prevents_duplicate_calls_across_jobs(
    posts, folder, calls, note
):
    label_step = asking(
        lambda texts: [note(text) or "NEUTRAL" for text in texts], journal_folder=folder
    )
    assert label_distinct(posts.filter("content < 'c'"), label_step).count() == 3
    assert label_distinct(posts, label_step).count() == 35
    assert sorted(calls.read_text().split()) == ["A", "a", "b", "c", "d", "viral"]


def test_backoff_is_exponential_and_respects_retry_after():
    clock, call_times = ReplayClock(NOW), []
    rate_limit_error = HTTPError(
        "https://labeler.invalid", 429, "busy", {"Retry-After": "120"}, None
    )
    failures = [
        ConnectionError(),
        ConnectionError(),
        rate_limit_error,
        ConnectionError(),
    ]

    def flaky_labeler(text):
        call_times.append((clock.now() - NOW).total_seconds())
        if failures:
            raise failures.pop(0)

    RateLimitedCaller(CallPolicy(), clock)(flaky_labeler, "x")
    assert call_times == [0, 1, 3, 123, 131]
    in_an_hour = format_datetime(datetime.now(UTC) + timedelta(hours=1), usegmt=True)
    assert retry_after({"Retry-After": in_an_hour}) == pytest.approx(3600, abs=5)
    assert [
        retry_after(headers) for headers in (None, {}, {"Retry-After": "soon"})
    ] == [None] * 3


def test_last_error_is_raised_when_retries_are_exhausted():
    attempts = []

    def failing_labeler(text):
        attempts.append(text)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        RateLimitedCaller(NO_DELAY_POLICY)(failing_labeler, "x")
    assert len(attempts) == NO_DELAY_POLICY.attempts


@pytest.mark.parametrize(
    ("labeler", "problem"),
    [
        (lambda texts: [], "gave 0 labels"),
        (lambda texts: ["NEUTRAL"] * 99, "gave 99 labels"),
        (lambda texts: ["ANGRY"] * len(texts), "outside the classes"),
    ],
)
def test_invalid_labeler_output_fails_the_job(posts, labeler, problem):
    with pytest.raises(Exception, match=problem):
        label_distinct(posts, asking(labeler))


def test_remote_labeling_resumes_without_duplicate_calls(
    spark, folder, calls, note, caplog
):
    answers_table = Table(spark, f"{folder}/answers", LABELER_ANSWERS)
    answers_table.overwrite(
        make_dataframe(
            spark,
            LABELER_ANSWERS,
            [(1, 0, day(30), VALID_RESPONSE), (2, 1, day(30), "prose")],
        )
    )
    texts = ["known", "same", "same", "busy", "prose", "fatal", "plain"]
    staging_df = make_dataframe(
        spark,
        STAGING,
        [*(post(n, text) for n, text in enumerate(texts)), post(9, moved=True)],
    )

    def request_label(text, broken):
        if text == "fatal" and broken:
            raise PermissionError("the key was refused")
        note(text)
        if text == "busy" and calls.read_text().count("busy") == 1:
            return Reply(429, VALID_RESPONSE, retry_after=900)
        return Reply(200, "prose" if text == "prose" else VALID_RESPONSE)

    def run(now=NOW, broken=False):
        labeler = RemoteLabeler(partial(request_label, broken=broken))
        policy = replace(REMOTE_POLICY, callers=1, attempts=3)
        return label_remotely(
            answers_table,
            f"{folder}/calls",
            staging_df,
            labeler,
            now,
            policy,
            clock=ReplayClock(now),
        )

    with pytest.raises(Exception, match="key was refused"):
        run(broken=True)
    with stopped_at_commit(answers_table.folder):
        run()
    result = run()
    assert Counter(calls.read_text().split()) == {
        "same": 2,
        "busy": 2,
        "prose": 3,
        "fatal": 1,
        "plain": 1,
    }
    assert_rate_limited(result.calls)
    ((throttled_at,),) = rows(result.calls.filter("status = 'error'"), "called_at")
    assert not [
        called_at
        for (called_at,) in rows(result.calls, "called_at")
        if throttled_at < called_at < throttled_at + timedelta(seconds=900)
    ]
    assert rows(result.unlabeled) == [(4,)] and "1 posts have no label" in caplog.text
    assert rows(answers_table.read().filter("answer_id > 2"), "tweet_id", "answer") == [
        (n, VALID_RESPONSE) for n in (1, 2, 3, 5, 6)
    ]
    assert rows(run(NOW + timedelta(hours=1)).calls, "tweet_id", "attempt_no") == [
        (4, 1),
        (4, 2),
        (4, 3),
    ]
    validate_table(answers_table.read(), LABELER_ANSWERS)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_recorded_calls_are_rate_limited_and_stop_at_first_valid_reply(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    calls_df = queries.remote_llm_labeling(spark, folder)
    assert_matches_sql(calls_df.drop("called_at"), folder, queries.REMOTE_CALLS_SQL)
    assert_rate_limited(calls_df)


def test_chat_client_sends_text_and_returns_raw_reply(monkeypatch):
    monkeypatch.setenv("LABELER_KEY", "made-up-key")
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(request)
        text = json.loads(request.data)["messages"][-1]["content"]
        if text.isdigit():
            raise HTTPError(
                request.full_url, int(text), "refused", {"Retry-After": "7"}, None
            )
        if text == "slow":
            raise TimeoutError
        if text == "filtered":
            return io.BytesIO(b'{"choices": []}')
        return io.BytesIO(
            json.dumps(
                {"choices": [{"message": {"content": f"about {text}"}}]}
            ).encode()
        )

    labeler = ChatLabeler(
        "https://labeler.invalid/chat/completions",
        "some-model",
        "LABELER_KEY",
        send=fake_send,
    )
    assert labeler("é") == Reply(200, "about é")
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert (labeler("429"), labeler("slow"), labeler("filtered")) == (
        Reply(429, retry_after=7),
        Reply(None),
        Reply(200),
    )
    assert [
        text
        for text in ("é", "400", "429", "503", "slow")
        if not labeler(text).shows_trouble()
    ] == ["é", "400"]
    with pytest.raises(HTTPError):
        labeler("401")
