"""Queries that score staging posts with the served model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.scoring import Model, compare_models, rank_classes
from tonemill.plans import scoring
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, SERVED_MODEL, Export
from tonemill.runtime import create_local_df


def daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the posts that have no product row and mark them as moved; return the product table."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("staging", "product")
    scoring.daily_scoring(warehouse, export.registry(), SERVED_MODEL, EXPORT_TIME)
    return warehouse.product.read()


def product_after_scoring_sql(posts_sql: str) -> str:
    """Build SQL for the product table after upserting the champion's predictions for the rows of `posts_sql`."""
    return f"""
        WITH fresh AS (
            SELECT tweet_id AS staging_tweet_id, topic, predicted AS predicted_sentiment, {sql.NOW} AS updated_at,
                   created_at, {sql.NOW} AS processed_at
            FROM {sql.scored(f"({posts_sql})", "content")})
        FROM fresh UNION ALL BY NAME FROM product_posts ANTI JOIN fresh USING (staging_tweet_id)
    """


DAILY_SCORING_SQL = product_after_scoring_sql(
    "FROM staging_posts ANTI JOIN product_posts ON tweet_id = staging_tweet_id"
)


def staging_after_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same job as `daily_scoring`, but return the staging table with the scored posts marked as moved."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("staging", "product")
    scoring.daily_scoring(warehouse, export.registry(), SERVED_MODEL, EXPORT_TIME)
    return warehouse.staging.read()


STAGING_AFTER_SCORING_SQL = f"""
    WITH marked AS (
        SELECT * REPLACE (true AS processed_done, true AS moved_to_product, {sql.NOW} AS processed_at,
                          {sql.NOW} AS moved_at, {sql.NOW} AS updated_at)
        FROM staging_posts ANTI JOIN product_posts ON tweet_id = staging_tweet_id
        WHERE EXISTS {sql.served_weights("champion")})
    FROM marked UNION ALL FROM staging_posts ANTI JOIN marked USING (tweet_id)
"""


def rescore_upsert_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore and upsert the last seven days of posts, e.g. after a model change; return the product table."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("staging", "product")
    scoring.rescore(warehouse, export.registry().champion(SERVED_MODEL), EXPORT_TIME)
    return warehouse.product.read()


RESCORE_UPSERT_PRODUCT_SQL = product_after_scoring_sql("""
    SELECT tweet_id, content, coalesce(p.topic, s.topic) AS topic, coalesce(p.created_at, s.created_at) AS created_at
    FROM staging_posts AS s LEFT JOIN product_posts AS p ON tweet_id = staging_tweet_id
    WHERE s.created_at >= '2024-01-24'
""")


def score_ranked(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Rank the three classes by probability for each post using `model`, which defaults to the champion."""
    export = Export(spark, data_dir)
    model = model or export.store().load(
        SERVED_MODEL, export.roles(SERVED_MODEL).champion
    )
    if model is None:
        return create_local_df(
            spark,
            [],
            "tweet_id bigint, class_rank int, sentiment string, probability double",
        )
    return rank_classes(
        export.read("staging_posts").select("tweet_id", "content"), "content", model
    )


SCORE_RANKED_SQL = f"""
    SELECT tweet_id, (row_number() OVER (post ORDER BY logit DESC, place DESC))::INT AS class_rank,
           {sql.CLASS_NAMES}[place] AS sentiment, round(exp(gap) / sum(exp(gap)) OVER post, 4) AS probability
    FROM (SELECT tweet_id, place, sums[place] / 1000 AS logit, logit - list_max(sums) / 1000 AS gap
          FROM {sql.scored("staging_posts", "content")}, range(1, 4) AS places(place))
    WINDOW post AS (PARTITION BY tweet_id)
"""


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger predictions per topic to show the impact of a promotion."""
    export = Export(spark, data_dir)
    roles = export.roles(SERVED_MODEL)
    store = export.store()
    champion, challenger = (
        store.load(SERVED_MODEL, version)
        for version in (roles.champion, roles.challenger)
    )
    return compare_models(export.read("staging_posts"), champion, challenger)


SHADOW_SCORING_SQL = f"""
    SELECT *, posts / sum(posts) OVER (PARTITION BY topic) AS topic_share FROM (
        SELECT old.topic, old.predicted AS champion_class, new.predicted AS challenger_class, count(*) AS posts
        FROM {sql.scored("staging_posts", "content")} AS old
        JOIN {sql.scored("staging_posts", "content", sql.served_weights("challenger"))} AS new USING (tweet_id)
        GROUP BY ALL)
"""
