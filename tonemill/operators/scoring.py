"""Score texts, using a join for stored token weights and batch inference for any other model."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    struct,
    when,
)

from tonemill.functions.labels import CLASSES, class_name
from tonemill.functions.logits import argmax, ranked_classes
from tonemill.functions.text import tokens
from tonemill.operators.joins import lookup_join, weighted_row_count
from tonemill.operators.rows import all_equal
from tonemill.parallelism import repartition_if_small
from tonemill.runtime import collect_metadata, compute_aggregates

VERSION = ["model_name", "model_version"]
WEIGHT_COLUMNS = ("w_negative", "w_neutral", "w_positive")
WEIGHTS_PER_LOGIT = 1000
BATCH_SIZE = 256

ModelVersion = tuple[str, str]
BatchLoader = Callable[[], Callable[[list[str]], ArrayLike]]


class Model(Protocol):
    """Interface for models that score a text column."""

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace the text column with `logits`, one per class. The other columns must uniquely identify each row."""


@dataclass(frozen=True, eq=False)
class TokenModel:
    """A linear classifier: a class's logit is the sum of its weights, in thousandths, over the text's tokens.

    Weights are read from the `columns` of `table`, filtered to `version` if the table holds several versions. The
    model has one row per `token` and at most `size` rows. Models that share a table are scored in a single scan.
    """

    table: DataFrame
    size: int
    columns: tuple[str, ...] = WEIGHT_COLUMNS
    version: ModelVersion | None = None

    def owns_row(self) -> Column:
        return all_equal(dict(zip(VERSION, self.version or ())))

    @property
    def weights(self) -> DataFrame:
        return (
            self.table.filter(self.owns_row())
            .select("token", *self.columns)
            .toDF("token", *WEIGHT_COLUMNS)
        )

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        return compute_logits_per_model(df, text_col, {"logits": self})


def make_batch_udf(
    loader: BatchLoader, batch_size: int = BATCH_SIZE, dim: int | None = None
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps texts to vectors, of length `dim` if given. `loader` is called once per task.

    Inference is slow and viral posts repeat, so texts are deduplicated within each Arrow batch. Nulls stay null.
    """

    def validate_and_convert(result: np.ndarray, num_texts: int) -> pa.Array:
        if result.shape != (num_texts, dim or result.shape[-1]):
            raise ValueError(
                f"the model gave a result of shape {result.shape} for {num_texts} texts"
            )
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, result.shape[1], np.int32), result.ravel()
        )

    @arrow_udf("array<double>")
    def predict_vectors(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = loader()
        for array in arrays:
            encoded = array.dictionary_encode()
            texts = encoded.dictionary.to_pylist()
            batches = (
                texts[start : start + batch_size]
                for start in range(0, len(texts), batch_size)
            )
            results = [
                validate_and_convert(np.asarray(predict(batch), np.float64), len(batch))
                for batch in batches
            ]
            yield pa.chunked_array(
                results, pa.list_(pa.float64())
            ).combine_chunks().take(encoded.indices)

    return predict_vectors


@dataclass(frozen=True)
class BatchModel:
    """A Python model. Each task calls `load` once to get a function that maps a list of texts to their logits."""

    load: BatchLoader
    batch_size: int = BATCH_SIZE

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        logits_udf = make_batch_udf(self.load, self.batch_size, len(CLASSES))
        return (
            repartition_if_small(df)
            .withColumn("logits", logits_udf(text_col))
            .drop(text_col)
        )


def load_version(weights: DataFrame, version: ModelVersion) -> TokenModel | None:
    """Load one model version, or return None if it has no weights. Only that version's rows are counted."""
    size = compute_aggregates(
        weights.filter(all_equal(dict(zip(VERSION, version)))),
        size=weighted_row_count("token"),
    )["size"]
    return TokenModel(weights, size, version=version) if size else None


class ModelStore:
    """Loads token models from a weights table keyed by model name, version and token."""

    def __init__(self, weights: DataFrame):
        self._weights = weights

    @cached_property
    def sizes(self) -> dict[ModelVersion, int]:
        """The token count, as measured by `weighted_row_count`, of every version that has weights."""
        counts = collect_metadata(
            self._weights.groupBy(*VERSION).agg(weighted_row_count("token")),
            "model versions",
        )
        return {(name, version): size for name, version, size in sorted(counts)}

    def load(self, name: str | None, version: str | None) -> TokenModel | None:
        """Load a model version, or return None if it has no weights."""
        if version is None or (name, version) not in self.sizes:
            return None
        return TokenModel(
            self._weights, self.sizes[name, version], version=(name, version)
        )


def _pivot_model_weights(models: list[TokenModel]) -> tuple[DataFrame, int]:
    """Pivot weights to one row per token, with model n's weight for class c in `weight_n_c`.

    Returns the pivoted DataFrame and an upper bound on its row count.
    """

    def select_weights(table: DataFrame) -> DataFrame:
        filters = {
            n: model.owns_row()
            for n, model in enumerate(models)
            if model.table is table
        }
        arrays = (
            when(cond, F.array(*models[n].columns)).alias(f"weights_{n}")
            for n, cond in filters.items()
        )
        return table.filter(reduce(operator.or_, filters.values())).select(
            "token", *arrays
        )

    tables = dict.fromkeys(model.table for model in models)
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(select_weights, tables),
    )
    exprs = {
        f"weight_{n}_{c}": f"weights_{n}[{c}]"
        for n in range(len(models))
        for c in CLASSES
    }
    source_sizes = {(model.table, model.version): model.size for model in models}
    if len(source_sizes) == 1:
        pivoted = unioned.selectExpr(
            "token", *(f"{expr} AS {name}" for name, expr in exprs.items())
        )
    else:
        pivoted = unioned.groupBy("token").agg(
            *(F.expr(f"max({expr}) AS {name}") for name, expr in exprs.items())
        )
    return pivoted, sum(source_sizes.values())


def compute_logits_per_model(
    df: DataFrame, text_col: str, models: Mapping[str, TokenModel]
) -> DataFrame:
    """Replace the text column with one logits column per model, named after the keys of `models`.

    Texts are tokenized once for all models. Token weights are summed map-side, in the task that exploded the text,
    so the shuffle carries one row per text and none of the text itself.
    """
    key_cols = [name for name in df.columns if name != text_col]
    exploded = repartition_if_small(df, *key_cols).select(
        *key_cols, explode_outer(tokens(text_col)).alias("token")
    )
    weights, max_rows = _pivot_model_weights(list(models.values()))
    joined = lookup_join(
        exploded,
        weights,
        "token",
        "left",
        spread_by=struct(*key_cols),
        lookup_rows=max_rows,
    )

    def build_logits_sql(model_index: int) -> str:
        sums = (
            f"coalesce(sum(weight_{model_index}_{c}), 0) / {WEIGHTS_PER_LOGIT}"
            for c in CLASSES
        )
        return f"array({', '.join(sums)})"

    return joined.groupBy(*key_cols).agg(
        *(F.expr(build_logits_sql(i)).alias(name) for i, name in enumerate(models))
    )


def classify(
    df: DataFrame, text_col: str, model: Model, name: str = "predicted_class"
) -> DataFrame:
    """Replace the text column with the predicted class. Ties resolve to the lowest class index."""
    return (
        model.with_logits(df, text_col)
        .withColumn(name, argmax(col("logits")))
        .drop("logits")
    )


def rank_classes(df: DataFrame, text_col: str, model: Model) -> DataFrame:
    """Explode each row into one row per class, with its 1-based `class_rank`, `sentiment` and `probability`."""
    key_cols = [name for name in df.columns if name != text_col]
    ranked = model.with_logits(df, text_col).select(
        *key_cols, posexplode(ranked_classes(col("logits")))
    )
    return ranked.select(
        *key_cols,
        (col("pos") + 1).alias("class_rank"),
        class_name(col("col.class_index")).alias("sentiment"),
        "col.probability",
    )


def classify_per_model(
    df: DataFrame, text_col: str, models: Mapping[str, TokenModel | None]
) -> DataFrame:
    """Replace the text column with one prediction column per model, in a single pass. Missing models yield nulls."""
    available = {name: model for name, model in models.items() if model}
    scored = (
        compute_logits_per_model(df, text_col, available)
        if available
        else df.drop(text_col)
    )
    return scored.withColumns(
        {n: argmax(col(n)) if n in available else lit(None).cast("int") for n in models}
    )


def compare_models(
    posts: DataFrame, champion: TokenModel | None, challenger: TokenModel | None
) -> DataFrame:
    """Cross-tabulate champion and challenger predictions per topic. The result is empty if either model is missing."""
    posts = posts.select("tweet_id", "topic", "content").filter(
        lit(bool(champion and challenger))
    )
    pair_counts = (
        classify_per_model(
            posts,
            "content",
            {"champion_class": champion, "challenger_class": challenger},
        )
        .groupBy("topic", "champion_class", "challenger_class")
        .agg(count("*").alias("posts"))
    )
    return pair_counts.withColumn(
        "topic_share", col("posts") / F.sum("posts").over(Window.partitionBy("topic"))
    )
