"""Call an external service from Spark tasks with rate limiting, backoff and a journal to avoid duplicate paid calls.

Time is divided into slots of one call each, assigned to tasks round-robin. Tasks need no coordination, and the
rate limit holds even if they start late or are retried.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, struct

from tonemill.parallelism import task_slots
from tonemill.runtime import register_pickle_by_value
from tonemill.sources.journal import Journal

register_pickle_by_value(__name__)

# Fields `call_with_journal` adds to each journal row: the call time and the earliest time for the next call.
TIME_FIELDS = "called_at timestamp_ntz, resume_at timestamp_ntz"

_SLOT_EPOCH = datetime(1970, 1, 1)
# A caller that wakes up late by more than this skips its slot.
_LATENESS_TOLERANCE = timedelta(milliseconds=50)
_MAX_BACKOFF_EXPONENT = 8


class Clock(Protocol):
    """Interface for reading the current time and waiting. All times are naive UTC datetimes."""

    def now(self) -> datetime: ...

    def wait_until(self, target_time: datetime) -> None: ...


class WallClock:
    def now(self) -> datetime:
        return datetime.now(UTC).replace(tzinfo=None)

    def wait_until(self, target_time: datetime) -> None:
        time.sleep(max((target_time - self.now()).total_seconds(), 0))


@dataclass
class ReplayClock:
    """Clock for replaying recorded calls. Advances to the target time without sleeping."""

    moment: datetime

    def now(self) -> datetime:
        return self.moment

    def wait_until(self, target_time: datetime) -> None:
        self.moment = max(self.moment, target_time)


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, retry and commit settings for service calls.

    Calls are spaced `pause_seconds` apart across the cluster and made by `callers` tasks. With no pause, all task
    slots are used. A request is tried up to `attempts` times. After a failure, the caller waits for the longer of the
    service's requested delay and `retry_seconds`, which doubles with each further consecutive failure. Responses are
    committed every `portion` rows.
    """

    pause_seconds: float = 0.0
    callers: int = 8
    attempts: int = 5
    retry_seconds: float = 1.0
    portion: int = 20

    def __post_init__(self):
        if (
            min(self.callers, self.attempts, self.portion) < 1
            or min(self.pause_seconds, self.retry_seconds) < 0
        ):
            raise ValueError(
                "callers, attempts and portions must be positive, and waiting times not negative"
            )


def retry_after(headers: Mapping[str, str] | None) -> float | None:
    """Parse the Retry-After header (seconds or a date) into a delay in seconds, or None if missing or invalid."""
    value = (headers or {}).get("Retry-After", "").strip()
    if value.isdecimal():
        return float(value)
    try:
        return (
            parsedate_to_datetime(value).replace(tzinfo=UTC) - datetime.now(UTC)
        ).total_seconds()
    except ValueError:
        return None


class RateLimitedCaller:
    """Enforces a call policy for the caller at `caller_index`. No calls are made before `resume_at`."""

    def __init__(
        self, policy: CallPolicy, clock: Clock = WallClock(), caller_index: int = 0
    ):
        pause = timedelta(seconds=policy.pause_seconds)
        self._policy = policy
        self._clock = clock
        self._number = caller_index
        self._pause = pause
        self._slot_length = pause + min(_LATENESS_TOLERANCE, pause / 50)
        self._failures = 0
        self.called_at = self.resume_at = _SLOT_EPOCH

    def _own_slot(self, earliest: datetime) -> datetime:
        slot = -((_SLOT_EPOCH - earliest) // self._slot_length)
        return (
            _SLOT_EPOCH
            + (slot + (self._number - slot) % self._policy.callers) * self._slot_length
        )

    def wait_turn(self) -> None:
        """Block until the next call is allowed and record that time in `called_at`."""
        self._clock.wait_until(self.resume_at)
        self.called_at = self._clock.now()
        while self._pause:
            slot_start = self._own_slot(self.called_at)
            self._clock.wait_until(slot_start)
            self.called_at = self._clock.now()
            if self.called_at - slot_start <= _LATENESS_TOLERANCE:
                break
        self.resume_at = self.called_at + self._pause

    def note_outcome(self, failed: bool, min_delay: float | None = None) -> None:
        """Back off exponentially after a failure, for at least `min_delay` seconds. A success resets the backoff."""
        if failed:
            delay = max(
                min_delay or 0,
                self._policy.retry_seconds
                * 2 ** min(self._failures, _MAX_BACKOFF_EXPONENT),
            )
            self.resume_at = max(
                self.resume_at, self._clock.now() + timedelta(seconds=delay)
            )
        self._failures = self._failures + 1 if failed else 0

    def __call__(self, func: Callable, arg):
        """Call `func(arg)` with retries, honoring Retry-After in an error's `headers`. Re-raise on the last attempt."""
        for attempt in range(1, self._policy.attempts + 1):
            self.wait_turn()
            try:
                result = func(arg)
            except Exception as error:
                if attempt == self._policy.attempts:
                    raise
                self.note_outcome(True, retry_after(getattr(error, "headers", None)))
            else:
                self.note_outcome(False)
                return result


def call_with_journal(
    requests: DataFrame,
    keys: Sequence[str],
    fetch_batch: Callable[[RateLimitedCaller, list[dict]], Iterable[Mapping]],
    journal: Journal,
    policy: CallPolicy,
    clock: Clock = WallClock(),
    batch_size: int = 1,
) -> DataFrame:
    """Fetch responses for requests not yet in the journal, and return the journal deduplicated on `keys`.

    `fetch_batch` maps a batch of requests to their remaining journal fields, using the supplied caller to reach the
    service. Tasks commit responses periodically and on failure, so retries and later runs skip those requests. If an
    executor is lost, only its uncommitted responses are fetched again.
    """
    existing = journal.read()
    pages = journal.new_pages()
    (resume_at,) = existing.agg(F.max("resume_at")).first()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        buffer = []
        caller = RateLimitedCaller(policy, clock, partition_id)
        committed = pages.read(partition_id, [*keys, "resume_at"])
        caller.resume_at = max(
            [resume_at or _SLOT_EPOCH, *(row.pop("resume_at") for row in committed)]
        )
        seen = {tuple(row.values()) for row in committed}
        pending = (
            row
            for batch in batches
            for row in batch.to_pylist()
            if tuple(row[key] for key in keys) not in seen
        )
        try:
            while request_batch := list(islice(pending, batch_size)):
                for request, response in zip(
                    request_batch, fetch_batch(caller, request_batch), strict=True
                ):
                    buffer.append(
                        {
                            **request,
                            **response,
                            "called_at": caller.called_at,
                            "resume_at": caller.resume_at,
                        }
                    )
                if len(buffer) >= policy.portion:
                    pages.commit(partition_id, buffer)
                    buffer = []
        finally:
            if buffer:
                pages.commit(partition_id, buffer)
        return iter(())

    num_tasks = (
        policy.callers if policy.pause_seconds else task_slots(requests.sparkSession)
    )
    missing = requests.join(existing, list(keys), "left_anti").repartitionById(
        num_tasks, pmod(F.hash(*keys), lit(num_tasks))
    )
    missing.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    # Concurrent attempts of the same task may have written duplicates, so keep the earliest response per key.
    return (
        journal.read()
        .groupBy(*keys)
        .agg(min_by(struct("*"), "called_at").alias("first"))
        .select("first.*")
    )
