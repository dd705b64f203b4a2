"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

NOW = "TIMESTAMP '2024-01-31'"
SPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
WORD = r"\p{L}\p{N}_"
EMOJI = r"[\x{25A0}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}]"
CLASS_NAMES = "['NEGATIVE', 'NEUTRAL', 'POSITIVE']"
DISTINCT_RAW_POSTS = "(SELECT DISTINCT * FROM raw_posts)"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM service_events)"
PENDING = f"(FROM staging_posts WHERE NOT moved_to_product AND created_at >= {NOW} - INTERVAL 7 DAY)"


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def regexp_replace_all(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def strip(text: str) -> str:
    return regexp_replace_all(text, f"^[{SPACE}]+|[{SPACE}]+$")


def remove_literals(text: str, literals: str) -> str:
    return f"list_reduce(list_prepend({text}, {literals}), lambda rest, piece: replace(rest, piece, ''))"


def clean_standard(text: str, literals: str) -> str:
    cleaned = regexp_replace_all(
        remove_literals(regexp_replace_all(f"lower({text})", EMOJI), literals),
        f"https?://[^{SPACE}]+",
    )
    return f"trim({regexp_replace_all(regexp_replace_all(cleaned, f'[{SPACE}]+', ' '), '[[:punct:]]')}, ' ')"


def with_clean_content(posts: str) -> str:
    """Add a `content` column: the post text after standard cleaning, with topic names removed."""
    topic_names = "(SELECT list(lower(topic) ORDER BY topic_rank) FROM topic_tags)"
    return f"(SELECT *, {clean_standard('text', 'names')} AS content FROM (SELECT *, {topic_names} AS names FROM {posts}))"


def parse_time(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')"
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


IS_VALID_RECORD = f"""coalesce(text IS NOT NULL AND length(topic) <= 255
    AND {parse_time("date_created")} IS NOT NULL AND {parse_time("date_scrape")} IS NOT NULL, false)"""


def loaded(posts: str) -> str:
    """Convert raw posts to staging rows, dropping invalid records and those with empty content."""
    return f"""(
        SELECT seq, topic, content, {parse_time("date_created")} AS created_at, {parse_time("date_scrape")} AS crawl_at
        FROM {with_clean_content(posts)} WHERE content <> '' AND {IS_VALID_RECORD})"""


FIRST_IN_RUN = f"""(
    FROM (SELECT * REPLACE ({strip("text")} AS text) FROM {DISTINCT_RAW_POSTS} WHERE text IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY run_at, text ORDER BY seq) = 1)"""


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def hashtags(text: str) -> str:
    return f"list_distinct(regexp_extract_all(lower({text}), '#[{WORD}]+'))"


def class_index(label: str) -> str:
    return f"(list_position({CLASS_NAMES}, upper({label})) - 1)"


def class_counts(index: str) -> str:
    names = ("negative", "neutral", "positive")
    return ", ".join(
        [
            "count(*) AS posts",
            *(f"{count(f'{index} = {n}')} AS {name}" for n, name in enumerate(names)),
        ]
    )


def examples(dataset: str) -> str:
    """Select the valid examples of a labelled dataset, with their `true_class`."""
    return f"""(
        SELECT example_id, text, {class_index("sentiment")} AS true_class FROM labeled_posts
        WHERE dataset = '{dataset}' AND text IS NOT NULL AND true_class IS NOT NULL)"""


def parsed_answers(answers: str) -> str:
    """Deduplicate and parse answers, adding `readable` (is a JSON object), `written` (raw label) and `class_index`."""
    return f"""(
        SELECT *, {class_index("written")} AS class_index
        FROM (SELECT *, CASE WHEN readable THEN answer ->> '$.sentiment' END AS written
              FROM (SELECT DISTINCT *, CASE WHEN json_valid(answer) THEN json_type(answer) = 'OBJECT' END AS readable
                    FROM {answers})))"""


PARSED_ANSWERS = parsed_answers("labeler_answers")

LATEST_LABELS = f"""(
    SELECT tweet_id, answer_id, answered_at, class_index FROM {PARSED_ANSWERS} WHERE class_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY answered_at DESC, answer_id DESC) = 1)"""

ALIASES = """(
    SELECT model_name, alias_name, model_version, event_at AS set_at
    FROM (FROM registry_events WHERE event_type IN ('set_alias', 'delete_alias') AND alias_name IS NOT NULL
          QUALIFY event_id = max(event_id) OVER (PARTITION BY model_name, alias_name))
    WHERE event_type = 'set_alias' AND model_version IS NOT NULL)"""

REGISTERED = """(
    SELECT DISTINCT model_name, model_version, TRY_CAST(model_version AS INT) AS number FROM registry_events
    WHERE event_type = 'register' AND regexp_full_match(model_version, '[1-9][0-9]{0,8}'))"""

STAGES = f"""(
    SELECT model_name, coalesce(stage_name, 'None') AS stage_name, max(number)::VARCHAR AS model_version,
           count(*) AS versions
    FROM {REGISTERED} LEFT JOIN (
        FROM registry_events WHERE event_type = 'set_stage'
        QUALIFY event_id = max(event_id) OVER (PARTITION BY model_name, model_version)
    ) USING (model_name, model_version)
    GROUP BY ALL)"""


def served_weights(alias: str) -> str:
    return f"""(
        FROM model_weights SEMI JOIN (FROM {ALIASES} WHERE model_name = 'tone_base' AND alias_name = '{alias}')
        USING (model_name, model_version))"""


def scored(relation: str, text: str, weights: str = served_weights("champion")) -> str:
    """Score each row with every model version in `weights`, adding per-class `sums` and the `predicted` class."""
    weight_sums = ", ".join(
        f"coalesce(sum(w_{name}), 0)::BIGINT"
        for name in ("negative", "neutral", "positive")
    )
    return f"""(
        SELECT *, list_position(sums, list_max(sums)) - 1 AS predicted FROM (
            SELECT words.* EXCLUDE (token), [{weight_sums}] AS sums
            FROM (SELECT *, unnest(list_append({tokens(text)}, NULL)) AS token
                  FROM {relation}, (SELECT DISTINCT model_name, model_version FROM {weights})) AS words
            LEFT JOIN {weights} AS stored USING (model_name, model_version, token)
            GROUP BY ALL))"""


def per_class_metrics(predictions: str) -> str:
    """Compute counts, precision, recall and F1 per model version and true class from `true_class` and `predicted`."""
    return f"""(
        WITH judged AS MATERIALIZED (FROM {predictions})
        SELECT model_name, model_version, class_index, support, coalesce(guesses, 0) AS predicted, true_positives,
               coalesce(true_positives / guesses, 0) AS "precision", true_positives / support AS recall,
               2 * true_positives / (support + coalesce(guesses, 0)) AS f1
        FROM (SELECT model_name, model_version, true_class AS class_index, count(*) AS support,
                     {count("predicted = true_class")} AS true_positives FROM judged GROUP BY ALL)
        LEFT JOIN (SELECT model_name, model_version, predicted AS class_index, count(*) AS guesses
                   FROM judged GROUP BY ALL) USING (model_name, model_version, class_index))"""


def version_metrics(predictions: str) -> str:
    """Compute accuracy and the weighted and macro averages of `per_class_metrics` for each model version."""
    metrics = ("precision", "recall", "f1")
    weighted = ", ".join(
        f'sum(support * "{m}" ORDER BY class_index) / sum(support) AS "{m}"'
        for m in metrics
    )
    macro = ", ".join(
        f'CASE WHEN count(*) > 1 THEN avg("{m}") END AS {m}_macro' for m in metrics
    )
    return f"""(
        SELECT model_name, model_version, sum(support)::BIGINT AS samples,
               sum(true_positives) / sum(support) AS accuracy, {weighted}, {macro}
        FROM {per_class_metrics(predictions)} GROUP BY model_name, model_version)"""


def batch_losses(outputs: str, order_by: str) -> str:
    """Compute cross-entropy loss per model version from `logits` and `true_class`, in batches of 32."""
    return f"""(
        SELECT model_name, model_version, sum(size)::BIGINT AS samples, count(*) AS batches, avg(mean) AS loss,
               sum(mean * size) / sum(size) AS sample_loss
        FROM (SELECT model_name, model_version, batch, count(*) AS size,
                     avg(ln(list_sum([exp(x::DOUBLE - top) FOR x IN logits])) + top - logits[true_class + 1]) AS mean
              FROM (SELECT *, list_max(logits)::DOUBLE AS top,
                           (row_number() OVER (PARTITION BY model_name, model_version ORDER BY {order_by}) - 1) // 32
                               AS batch
                    FROM {outputs})
              GROUP BY model_name, model_version, batch)
        GROUP BY ALL)"""


TEST_METRICS = version_metrics(scored(examples("test"), "text", "model_weights"))
