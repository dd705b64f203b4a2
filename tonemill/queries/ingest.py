"""Queries that deduplicate and validate raw posts and load them into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.operators import constraints, dedupe, moves
from tonemill.operators.numbering import assign_surrogate_keys
from tonemill.plans import ingest
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, Export
from tonemill.sources.lake import RawLake
from tonemill.sources.raw_files import read_column_map


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, land, clean, validate and load every crawl run; return the rows inserted into staging."""
    export = Export(spark, data_dir)
    lake = RawLake(spark, export.sandbox("raw"))
    inserted = ingest.hourly_ingest(
        export.warehouse("staging"),
        lake,
        export.read("raw_posts"),
        export.load_rules(),
        EXPORT_TIME,
    )
    flags = ("moved_to_product", "processed_done")
    return inserted.select(
        "seq",
        "tweet_id",
        "topic",
        "content",
        "created_at",
        "crawl_at",
        "updated_at",
        *flags,
    )


# Surrogate keys are omitted because they are only guaranteed to be unique and greater than the existing keys.
INGESTED_POSTS_SQL = f"""
    SELECT *, {sql.NOW} AS updated_at, false AS moved_to_product, false AS processed_done
    FROM {sql.loaded(sql.FIRST_IN_RUN)}
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts that the hourly ingest would reject, with the rules they violate."""
    export = Export(spark, data_dir)
    posts = dedupe.deduplicate_by_text(export.read("raw_posts"), within=["run_at"])
    rules = export.load_rules()
    return ingest.rejected(ingest.clean_and_validate(posts, rules)).select(
        "seq", "run_at", "topic", "reason"
    )


_VIOLATED_RULES = f"""list_filter([
    if(text IS NULL, 'text_null', NULL),
    if({sql.parse_time("date_created")} IS NULL, 'bad_date_created', NULL),
    if({sql.parse_time("date_scrape")} IS NULL, 'bad_date_scrape', NULL),
    if(topic IS NULL, 'topic_null', NULL),
    if(length(topic) > 255, 'topic_too_long', NULL)], lambda broken: broken IS NOT NULL)"""

REJECTED_RECORDS_SQL = f"""
    SELECT seq, run_at, topic, array_to_string({_VIOLATED_RULES}, ',') AS reason
    FROM {sql.with_clean_content(sql.FIRST_IN_RUN)} WHERE content <> '' AND NOT {sql.IS_VALID_RECORD}
"""


def all_or_nothing_insert(
    spark: SparkSession, data_dir: str, column_map_path: str | None = None
) -> DataFrame:
    """Insert raw posts as is into an empty staging table, rolling back runs with invalid rows; return the report."""
    export = Export(spark, data_dir)
    column_map = (
        read_column_map(spark, column_map_path)
        if column_map_path
        else constraints.RAW_TO_STAGING
    )
    return ingest.insert_runs(
        export.warehouse().staging, export.read("raw_posts"), column_map, EXPORT_TIME
    )


ALL_OR_NOTHING_INSERT_SQL = f"""
    SELECT run_at, count(*) AS records, {sql.count(f"NOT {sql.IS_VALID_RECORD}")} AS bad_records,
           if(bad_records = 0, 'committed', 'rolled_back') AS status, if(bad_records = 0, records, 0) AS inserted_rows
    FROM raw_posts GROUP BY run_at
"""


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw posts by text across all runs and topics, keeping the first with a count of `copies`."""
    deduplicated = dedupe.deduplicate_with_counts(
        Export(spark, data_dir).read("raw_posts")
    )
    return deduplicated.select(
        "seq", "text", "run_at", "topic", "date_created", "date_scrape", "copies"
    )


_STRIPPED = (
    f"(SELECT * REPLACE ({sql.strip('text')} AS text) FROM {sql.DISTINCT_RAW_POSTS})"
)

DEDUPE_FIRST_SQL = f"""
    SELECT seq, text, run_at, topic, date_created, date_scrape, count(*) OVER (PARTITION BY text) AS copies
    FROM {_STRIPPED} WHERE text IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY text)
"""


def crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts, distinct texts and posts retained after deduplication, per crawl run and topic."""
    return dedupe.crawl_counts(Export(spark, data_dir).read("raw_posts"))


CRAWL_COUNTS_SQL = f"""
    SELECT run_at, topic, count(*) AS hits, count(DISTINCT text) AS distinct_texts,
           {sql.count("text IS NOT NULL AND seq = first_seq")} AS kept_posts
    FROM (SELECT *, min(seq) OVER (PARTITION BY run_at, text) AS first_seq FROM {_STRIPPED}) GROUP BY ALL
"""


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct texts crawled for each topic, per day and over the trailing week."""
    return dedupe.estimate_distinct_texts(Export(spark, data_dir).read("raw_posts"))


EXACT_DISTINCT_TEXTS_SQL = f"""
    WITH seen AS (
        SELECT topic, run_at::DATE AS run_day, {sql.strip("text")} AS text FROM raw_posts
        WHERE topic IS NOT NULL AND text IS NOT NULL)
    SELECT *, (SELECT count(DISTINCT text) FROM seen
               WHERE topic = daily.topic AND run_day BETWEEN daily.run_day - 6 AND daily.run_day) AS week_texts
    FROM (SELECT topic, run_day, count(*) AS records, count(DISTINCT text) AS day_texts FROM seen GROUP BY ALL) AS daily
"""


def assign_staging_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to raw posts in arrival order, starting after the highest staging key."""
    export = Export(spark, data_dir)
    return assign_surrogate_keys(
        export.read("raw_posts"), "seq", export.read("staging_posts"), "tweet_id"
    )


ASSIGN_STAGING_IDS_SQL = f"""
    SELECT seq, (SELECT coalesce(max(tweet_id), 0) FROM staging_posts) + row_number() OVER (ORDER BY seq) AS tweet_id
    FROM {sql.DISTINCT_RAW_POSTS}
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse constraint violations in the raw posts and product table, one row per record and rule."""
    export = Export(spark, data_dir)
    orphans = moves.find_orphaned_rows(
        export.read("product_posts"), export.read("staging_posts")
    )
    orphan_violations = orphans.select(
        lit("orphan_product"), "staging_tweet_id", lit(1)
    )
    return constraints.find_raw_violations(export.read("raw_posts")).union(
        orphan_violations
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
    WITH keyed AS (SELECT *, count(*) AS occurrences FROM raw_posts GROUP BY ALL)
    SELECT unnest({_VIOLATED_RULES}) AS rule, seq AS row_key, occurrences FROM keyed
    UNION ALL SELECT 'duplicate_key', seq, occurrences FROM keyed WHERE occurrences > 1
    UNION ALL SELECT 'orphan_product', staging_tweet_id, 1
              FROM product_posts ANTI JOIN staging_posts ON tweet_id = staging_tweet_id
"""
