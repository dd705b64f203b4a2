"""Queries for labeler responses and the labeling backlog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.errors import DataError
from tonemill.functions.labels import class_name
from tonemill.operators import labeling
from tonemill.operators.pacing import CallPolicy, ReplayClock
from tonemill.plans.labeling import REMOTE_POLICY, label_remotely
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, Export
from tonemill.sources.schemas import LABELER_ANSWERS
from tonemill.sources.table import Table

STORED_LABELER = ("mood_large", "3")

# Recorded calls cost nothing to replay, so commit them in larger batches.
REPLAY_POLICY = replace(REMOTE_POLICY, portion=1_000)


def labeling_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the posts available for labeling (recent and not yet moved to product) per topic."""
    export = Export(spark, data_dir)
    pending = labeling.get_pending_posts(export.read("staging_posts"), EXPORT_TIME)
    return labeling.labeling_backlog(pending, export.read("labeler_answers"))


_NO_LABELER_ANSWER = "tweet_id NOT IN (SELECT tweet_id FROM labeler_answers)"

LABELING_BACKLOG_SQL = f"""
    SELECT topic, count(*) AS pending, {sql.count(_NO_LABELER_ANSWER)} AS never_asked, min(created_at) AS oldest_created_at
    FROM {sql.PENDING} GROUP BY topic
"""


def next_labeling_batch(
    spark: SparkSession, data_dir: str, limit: int = labeling.BATCH_LIMIT
) -> DataFrame:
    """Return the oldest pending posts not yet sent to the labeler, or all of them if `limit` is 0."""
    export = Export(spark, data_dir)
    pending = labeling.get_pending_posts(export.read("staging_posts"), EXPORT_TIME)
    return labeling.get_next_batch(pending, export.read("labeler_answers"), limit)


NEXT_LABELING_BATCH_SQL = f"""
    SELECT tweet_id, content, created_at FROM {sql.PENDING} WHERE {_NO_LABELER_ANSWER} ORDER BY created_at, tweet_id LIMIT 30
"""


def parse_labeler_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sentiment from each labeler response, reporting any failure reason in `status`."""
    parsed = labeling.parse_answers(Export(spark, data_dir).read("labeler_answers"))
    sentiment = class_name(col("class_index")).alias("sentiment")
    return parsed.select("answer_id", "tweet_id", "status", sentiment).distinct()


_REPLY_STATUS = """CASE WHEN class_index IS NOT NULL THEN 'ok' WHEN written IS NOT NULL THEN 'bad_label'
    WHEN readable THEN 'no_label' ELSE 'unreadable' END"""

PARSE_LABELER_ANSWERS_SQL = f"""
    SELECT answer_id, tweet_id, {_REPLY_STATUS} AS status, {sql.CLASS_NAMES}[class_index + 1] AS sentiment
    FROM {sql.PARSED_ANSWERS}
"""


def label_distinct_texts(
    spark: SparkSession,
    data_dir: str,
    labeler: labeling.Labeler | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Label all posts, calling the labeler once per distinct text. The default labeler is a large stored model."""
    export = Export(spark, data_dir)
    if labeler:
        label_step = labeling.asking(labeler, policy)
    elif model := export.store().load(*STORED_LABELER):
        label_step = labeling.make_model_label_step(model)
    else:
        raise DataError(f"there are no weights for {STORED_LABELER}")
    labeled = labeling.label_distinct(
        export.read("staging_posts").select("tweet_id", "content"), label_step
    )
    return labeled.select("tweet_id", "sentiment", "copies")


_LABELER_WEIGHTS = (
    f"(FROM model_weights WHERE (model_name, model_version) = {STORED_LABELER})"
)

LABEL_DISTINCT_TEXTS_SQL = f"""
    SELECT tweet_id, {sql.CLASS_NAMES}[predicted + 1] AS sentiment, count(*) OVER (PARTITION BY content) AS copies
    FROM {sql.scored("staging_posts", "content", _LABELER_WEIGHTS)}
"""


def labeler_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production accuracy per topic by comparing stored predictions with the labeler's labels."""
    export = Export(spark, data_dir)
    return labeling.model_agreement(
        export.read("product_posts"), export.read("labeler_answers")
    )


LABELER_MODEL_AGREEMENT_SQL = f"""
    SELECT topic, count(*) AS posts, count(class_index) AS labeled,
           {sql.count("class_index = predicted_sentiment")} AS agreed, agreed / nullif(labeled, 0) AS accuracy
    FROM product_posts LEFT JOIN {sql.LATEST_LABELS} ON tweet_id = staging_tweet_id GROUP BY topic
"""


def remote_llm_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pending posts by replaying recorded responses instead of calling the LLM; return the call log."""
    export = Export(spark, data_dir)
    answers = Table(spark, export.sandbox("answers"), LABELER_ANSWERS).adopt(
        export.path("labeler_answers")
    )
    inputs = export.read("staging_posts"), labeling.make_replay_labeler(
        export.read("labeler_replies")
    )
    run = label_remotely(
        answers,
        export.sandbox("calls"),
        *inputs,
        EXPORT_TIME,
        REPLAY_POLICY,
        clock=ReplayClock(EXPORT_TIME),
    )
    return run.calls.select(
        "tweet_id", "attempt_no", "called_at", "status", "sentiment"
    )


_SERVED_REPLIES = (
    "(SELECT *, if(status_code = 200, reply, NULL) AS answer FROM labeler_replies)"
)

# Call timestamps are omitted because they are only required to respect the rate limit.
REMOTE_CALLS_SQL = f"""
    SELECT tweet_id, attempt_no,
           CASE WHEN status_code = 200 THEN {_REPLY_STATUS} WHEN status_code IS NULL THEN 'timeout'
                ELSE 'error' END AS status,
           {sql.CLASS_NAMES}[class_index + 1] AS sentiment
    FROM (SELECT tweet_id, unnest(range(1, 6)) AS attempt_no
          FROM {sql.PENDING} ANTI JOIN {sql.LATEST_LABELS} USING (tweet_id))
    LEFT JOIN {sql.parsed_answers(_SERVED_REPLIES)} USING (tweet_id, attempt_no)
    QUALIFY attempt_no <= min(if(class_index IS NULL, 5, attempt_no)) OVER (PARTITION BY tweet_id)
"""
