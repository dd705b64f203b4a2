"""Queries for model registry state and history, and for evaluating model versions on the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import gates, registry
from tonemill.operators.datasets import filter_valid_examples
from tonemill.plans import validation
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, SERVED_MODEL, Export
from tonemill.runtime import create_local_df


def next_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and next version numbers for each model."""
    return registry.version_numbers(Export(spark, data_dir).read("registry_events"))


NEXT_MODEL_VERSION_SQL = f"""
    SELECT model_name, count(number) AS versions, max(number) AS latest_version,
           coalesce(max(number), 0) + 1 AS next_version
    FROM (SELECT DISTINCT model_name FROM registry_events) LEFT JOIN {sql.REGISTERED} USING (model_name) GROUP BY ALL
"""


def latest_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version per model and stage."""
    return registry.latest_in_stage(Export(spark, data_dir).read("registry_events"))


LATEST_IN_STAGE_SQL = f"FROM {sql.STAGES}"


def current_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version that each alias, such as champion or challenger, currently points to."""
    return registry.current_aliases(Export(spark, data_dir).read("registry_events"))


CURRENT_ALIASES_SQL = f"FROM {sql.ALIASES}"


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's champion versions, with their start and end times and the versions they replaced."""
    return registry.champion_history(Export(spark, data_dir).read("registry_events"))


CHAMPION_HISTORY_SQL = """
    WITH changes AS (
        SELECT *, if(event_type = 'set_alias', model_version, NULL) AS holder FROM registry_events
        WHERE alias_name = 'champion' AND event_type IN ('set_alias', 'delete_alias'))
    SELECT event_id, model_name, model_version, event_at AS started_at,
           (SELECT arg_min(event_at, event_id) FROM changes
            WHERE model_name = reign.model_name AND event_id > reign.event_id
              AND holder IS DISTINCT FROM reign.holder) AS ended_at,
           (SELECT arg_max(holder, event_id) FROM changes
            WHERE model_name = reign.model_name AND event_id < reign.event_id) AS replaced_version
    FROM (FROM changes QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY model_name ORDER BY event_id))
        AS reign
    WHERE holder IS NOT NULL
"""


def _read_test_set(export: Export) -> DataFrame:
    return filter_valid_examples(export.read("labeled_posts"), "test")


def _alias_versions_sql(alias: str) -> str:
    return f"(SELECT model_name, model_version FROM {sql.ALIASES} WHERE alias_name = '{alias}')"


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate, validate and rank every stored model version on the test set."""
    export = Export(spark, data_dir)
    return gates.build_leaderboard(_read_test_set(export), export.store())


MODEL_LEADERBOARD_SQL = f"""
    SELECT model_name, model_version, samples AS examples, accuracy, f1,
           if(accuracy >= 0.8, 'approved', 'rejected') AS validation_status,
           (rank() OVER (ORDER BY round(f1, 9) DESC, round(accuracy, 9) DESC))::INT AS place
    FROM {sql.TEST_METRICS}
"""


def champion_evaluation(
    spark: SparkSession, data_dir: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Evaluate the champion on the test set; return its metrics, loss and confusion matrix (rows are true classes)."""
    export = Export(spark, data_dir)
    version = export.roles(model_name).champion
    champion = export.store().load(model_name, version)
    report = (
        validation.evaluate(_read_test_set(export), "example_id", champion)
        if champion
        else {}
    )
    schema = """model_version string, samples bigint, accuracy double, precision double, recall double, f1 double,
        loss double, confusion array<array<bigint>>"""
    return create_local_df(
        spark, [{"model_version": version, **report}] if report else [], schema
    )


def _confusion_row_sql(true_class: int) -> str:
    return f"[{', '.join(sql.count(f'true_class = {true_class} AND predicted = {p}') for p in range(3))}]"


CHAMPION_EVALUATION_SQL = f"""
    WITH outputs AS (
        SELECT *, [total / 1000 FOR total IN sums] AS logits FROM {sql.scored(sql.examples("test"), "text")})
    SELECT model_version, samples, accuracy, "precision", recall, f1, loss,
           (SELECT [{", ".join(map(_confusion_row_sql, range(3)))}] FROM outputs) AS confusion
    FROM {sql.version_metrics("outputs")}
    JOIN {sql.batch_losses("outputs", "example_id")} USING (model_name, model_version, samples)
"""


def retrain_gate(
    spark: SparkSession, data_dir: str, threshold: float = gates.RETRAIN_BELOW
) -> DataFrame:
    """Flag models for retraining when their champion's test accuracy is below `threshold`."""
    export = Export(spark, data_dir)
    return gates.evaluate_retrain_gate(
        _read_test_set(export),
        export.read("registry_events"),
        export.store(),
        threshold,
    )


RETRAIN_GATE_SQL = f"""
    SELECT model_name, model_version, coalesce(accuracy, 0) AS accuracy, coalesce(accuracy, 0) < 0.85 AS should_train
    FROM (SELECT model_name, coalesce(model_version, latest_version::VARCHAR) AS model_version
          FROM ({NEXT_MODEL_VERSION_SQL}) LEFT JOIN {_alias_versions_sql("champion")} USING (model_name))
    LEFT JOIN {sql.TEST_METRICS} USING (model_name, model_version)
"""


def promotion_decision(
    spark: SparkSession, data_dir: str, metric: str = "f1"
) -> DataFrame:
    """Determine whether each model's challenger outperforms its champion on the test set, by 'f1' or 'accuracy'."""
    export = Export(spark, data_dir)
    return gates.decide_promotion(
        _read_test_set(export), export.read("registry_events"), export.store(), metric
    )


PROMOTION_DECISION_SQL = f"""
    WITH measured AS (FROM {sql.ALIASES} LEFT JOIN {sql.TEST_METRICS} USING (model_name, model_version))
    SELECT model_name, new.model_version AS challenger_version, old.model_version AS champion_version,
           new.f1 AS challenger_f1, old.f1 AS champion_f1, coalesce(new.f1 > coalesce(old.f1, -1), false) AS promote
    FROM (FROM measured WHERE alias_name = 'challenger') AS new
    LEFT JOIN (FROM measured WHERE alias_name = 'champion') AS old USING (model_name)
"""


def validate_and_promote(
    spark: SparkSession, data_dir: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Validate the latest Staging version and promote it if it passes and beats the champion; return the result."""
    export = Export(spark, data_dir)
    record = validation.validate_and_promote(
        export.registry(), export.read("labeled_posts"), model_name, EXPORT_TIME
    )
    result_row = {
        **vars(record),
        **record.metrics,
        "validation_status": record.status,
        "champion_f1": record.champion_metrics.get("f1"),
    }
    schema = """model_name string, model_version string, accuracy double, f1 double, validation_status string,
        champion_model string, champion_version string, champion_f1 double, promoted boolean"""
    return create_local_df(spark, [result_row], schema)


VALIDATE_AND_PROMOTE_SQL = f"""
    WITH measured AS {sql.TEST_METRICS}
    SELECT new.model_name, new.model_version, new.accuracy, new.f1,
           CASE WHEN new.accuracy >= 0.8 THEN 'approved' WHEN new.accuracy < 0.8 THEN 'rejected' ELSE 'failed' END
               AS validation_status,
           old.model_name AS champion_model, old.model_version AS champion_version, old.f1 AS champion_f1,
           coalesce(new.accuracy >= 0.8 AND (old.model_name IS NULL OR new.f1 > old.f1), false) AS promoted
    FROM (FROM (SELECT 'tone_base' AS model_name, 'Staging' AS stage_name)
          LEFT JOIN {sql.STAGES} USING (model_name, stage_name)
          LEFT JOIN measured USING (model_name, model_version)) AS new
    LEFT JOIN (FROM {_alias_versions_sql("champion")} LEFT JOIN measured USING (model_name, model_version)
               ORDER BY model_name LIMIT 1) AS old ON true
"""


def validate_to_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's latest Staging version, report its loss, and set it as the challenger if it passes."""
    export = Export(spark, data_dir)
    sandbox_registry = export.registry()
    config = validation.ValidationConfig(to_champion=False)
    records = validation.validate_models(
        sandbox_registry, export.read("labeled_posts"), EXPORT_TIME, config
    )
    roles = sandbox_registry.all_roles()
    result_rows = [
        {
            **vars(record),
            **record.metrics,
            "validation_status": record.status,
            "challenger_version": roles.get(
                record.model_name, registry.ModelRoles()
            ).challenger,
        }
        for record in records
    ]
    schema = """model_name string, model_version string, accuracy double, f1 double, loss double,
        validation_status string, challenger_version string, champion_version string"""
    return create_local_df(spark, result_rows, schema)


VALIDATE_TO_CHALLENGER_SQL = f"""
    WITH outputs AS (
        SELECT *, [total / 1000 FOR total IN sums] AS logits
        FROM {sql.scored(sql.examples("test"), "text", "model_weights")})
    SELECT new.model_name, new.model_version, accuracy, f1, loss,
           CASE WHEN accuracy >= 0.8 THEN 'approved' WHEN accuracy < 0.8 THEN 'rejected' ELSE 'failed' END
               AS validation_status,
           if(accuracy >= 0.8, new.model_version, challenger.model_version) AS challenger_version,
           champion.model_version AS champion_version
    FROM (FROM (FROM {sql.STAGES} WHERE stage_name = 'Staging')
          LEFT JOIN {sql.version_metrics("outputs")} USING (model_name, model_version)
          LEFT JOIN {sql.batch_losses("outputs", "example_id")} USING (model_name, model_version, samples)) AS new
    LEFT JOIN {_alias_versions_sql("challenger")} AS challenger ON new.model_name = challenger.model_name
    LEFT JOIN {_alias_versions_sql("champion")} AS champion ON new.model_name = champion.model_name
"""
