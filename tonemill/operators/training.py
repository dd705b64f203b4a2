"""Distributed training of token models using iterative parameter mixing (McDonald, Hall and Mann, 2010).

Examples are hash-partitioned once into shards of bounded size. Weights and optimiser state are stored in a table with
one row per shard and token. In each epoch, every shard runs mini-batch gradient descent and Spark averages the
results per token, so no task needs the whole model. The result is independent of input order and partitioning.
Unlike MLlib's logistic regression, this supports warm starts, per-epoch metrics, and fitting multiple models in a
single pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    ln,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tonemill.errors import DataError
from tonemill.functions.text import tokens
from tonemill.operators.descent import Shard, TokenState, run_gradient_descent
from tonemill.operators.joins import weighted_row_count
from tonemill.operators.scoring import WEIGHT_COLUMNS, WEIGHTS_PER_LOGIT, TokenModel
from tonemill.operators.splits import SEED, draw
from tonemill.runtime import (
    materialize,
    observe_metrics,
    temporary_tables,
    compute_aggregates,
)

log = logging.getLogger(__name__)

SHARD_EXAMPLES = 20_000
SHARD_BYTES = 4 << 20

# Each schedule maps training progress (0 to 1) to a learning-rate multiplier.
SCHEDULES = {
    "linear": lambda progress: 1 - progress,
    "cosine": lambda progress: (1 + np.cos(np.pi * progress)) / 2,
    "constant": np.ones_like,
}

_NO_FOLD = -1
_RATES_PER_EPOCH = 17
_SMALLEST_SHARD = 256

# Number of epochs chained into one query. The serialized examples are shuffled once per query.
_EPOCHS_PER_QUERY = 4

# State columns per trial: one for each weight, followed by one for the squared gradients.
_CELLS = len(WEIGHT_COLUMNS) + 1

# Fixed-point scale. Weights are summed as integer millionths so the result is independent of summation order.
_UNITS = 1_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. `schedule` (see SCHEDULES) spans all epochs; `shards=0` derives the shard count from the data."""

    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.2
    schedule: str = "linear"
    seed: int = SEED
    weight_decay: float = 0.01
    shards: int = 0

    def __post_init__(self):
        if min(self.weight_decay, self.shards) < 0:
            raise ValueError("weight decay and shards cannot be negative")
        if min(self.epochs, self.batch_size, self.learning_rate) <= 0:
            raise ValueError("epochs, batch size and learning rate must be positive")
        if self.schedule not in SCHEDULES:
            raise ValueError(f"the schedule must be one of {', '.join(SCHEDULES)}")

    def rate_shares(self, epoch: int) -> np.ndarray:
        """Return the learning-rate multipliers at evenly spaced points in `epoch` (1-based)."""
        return SCHEDULES[self.schedule](
            np.linspace(epoch - 1, epoch, _RATES_PER_EPOCH) / self.epochs
        )


@dataclass(frozen=True)
class Trial:
    """One of several models fitted in the same pass. It trains on all examples outside `skipped_fold`."""

    learning_rate: float
    skipped_fold: int = _NO_FOLD


@dataclass(frozen=True)
class FitResult:
    """A single weights table for all trials, and the mean training loss per epoch and trial."""

    table: DataFrame
    size: int
    losses: list[list[float]]

    def model(self, trial: int = 0, epoch: int | None = None) -> TokenModel:
        """Return a trial's final model, or its checkpoint from a retained `epoch` (1-based)."""
        return TokenModel(
            self.table, self.size, _weight_columns(epoch or len(self.losses), trial)
        )

    def epoch_losses(self, trial: int = 0) -> list[float]:
        return [losses[trial] for losses in self.losses]


def _weight_columns(epoch: int, trial: int) -> tuple[str, ...]:
    return tuple(f"{name}_epoch{epoch}_trial{trial}" for name in WEIGHT_COLUMNS)


class DataVolume(NamedTuple):
    """The size of the training set."""

    examples: int
    text_bytes: int


def volume_aggregates(predicate: Column | None = None) -> dict[str, Column]:
    """Return DataVolume aggregates over the rows matching `predicate` (default: all), to add to an existing scan."""
    predicate = lit(True) if predicate is None else predicate
    return {
        "examples": count_if(predicate),
        "text_bytes": zeroifnull(F.sum(when(predicate, octet_length("text")))),
    }


def count_examples_and_shards(
    examples: DataFrame, examples_per_shard: int, volume: DataVolume | None = None
) -> tuple[int, int]:
    """Return the example count and the shard count needed to stay within `examples_per_shard` and SHARD_BYTES of text.

    The examples are scanned only if `volume` is not provided.
    """
    num_examples, text_bytes = volume or DataVolume(
        **compute_aggregates(examples, **volume_aggregates())
    )
    if not num_examples:
        raise DataError("there are no examples to train on")
    return num_examples, math.ceil(
        max(num_examples / examples_per_shard, text_bytes / SHARD_BYTES)
    )


def _build_shards(
    examples: DataFrame, key: str, seed: int, num_shards: int
) -> DataFrame:
    """Build one row per shard: examples serialized in key order, sorted `tokens` and document frequencies (`texts`)."""

    def serialize_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(key)
        token_lists = rows["tokens"].combine_chunks()
        vocab = token_lists.flatten().unique().sort()
        columns = (
            pc.index_in(token_lists.flatten(), vocab),
            token_lists.value_lengths(),
            rows["true_class"],
            rows["fold"],
        )
        shard = Shard(*(column.to_numpy() for column in columns))
        pairs = np.unique(
            shard.tokens.astype(np.int64) * len(rows)
            + np.repeat(np.arange(len(rows)), shard.lengths)
        )
        doc_freqs = np.bincount(pairs // len(rows))
        vocab_array = pa.ListArray.from_arrays([0, len(vocab)], vocab)
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "tokens": vocab_array,
                "texts": [doc_freqs],
                "packed": [shard.to_bytes()],
            }
        )

    shard = pmod(draw(key, seed, lit("shard")), lit(num_shards)).cast("int")
    fold = col("fold") if "fold" in examples.columns else lit(0).alias("fold")
    sharded = examples.select(
        shard.alias("shard"), key, "true_class", fold, tokens("text").alias("tokens")
    )
    schema = "shard int, tokens array<string>, texts array<bigint>, packed binary"
    return sharded.groupBy("shard").applyInArrow(serialize_shard, schema)


def _param_column_names(trials: int) -> list[str]:
    return [f"cell_{i}" for i in range(trials * _CELLS)]


def _load_initial_params(start: TokenModel, trials: int) -> DataFrame:
    params = [
        expr(f"bigint({name}) * {_UNITS // WEIGHTS_PER_LOGIT}")
        for name in (*WEIGHT_COLUMNS, 0)
    ]
    return start.weights.select("token", *params * trials).toDF(
        "token", *_param_column_names(trials)
    )


def _init_state(
    shards: DataFrame, examples: int, start: TokenModel | None, trials: int
) -> DataFrame:
    """Build one row per shard and token: its index (`place`), shard count (`holders`), `idf` (0 to 1) and parameters."""
    exploded = shards.select(
        "shard", posexplode(arrays_zip("tokens", "texts")).alias("place", "entry")
    )
    rows = exploded.select(
        "shard", "place", col("entry.tokens").alias("token"), "entry.texts"
    )
    params, token_window = dict.fromkeys(
        _param_column_names(trials), lit(0).cast("bigint")
    ), Window.partitionBy("token")
    if start:
        rows = rows.unionByName(
            _load_initial_params(start, trials), allowMissingColumns=True
        )
        params = {name: zeroifnull(F.max(name).over(token_window)) for name in params}
    idf = (1 + ln((examples + 1) / (F.sum("texts").over(token_window) + 1))) / (
        1 + math.log((examples + 1) / 2)
    )
    state = rows.withColumns(
        {"holders": count("shard").over(token_window), "idf": idf, **params}
    )
    return state.filter(isnotnull("shard")).drop("texts")


def _average_shard_params(moved: DataFrame, trials: int) -> DataFrame:
    """Average each token's parameters across shards. Skew is bounded, as a token has at most one row per shard."""
    mean_sql = (
        "sum({}) OVER (PARTITION BY token) div count(*) OVER (PARTITION BY token)"
    )
    return moved.withColumns(
        {name: expr(mean_sql.format(name)) for name in _param_column_names(trials)}
    )


def _epoch(
    shards: DataFrame,
    state: DataFrame,
    trials: Sequence[Trial],
    settings: TrainingSettings,
    epoch: int,
) -> DataFrame:
    """Train each shard for one epoch and return the updated state, scaled by _UNITS.

    Each shard appends a metrics row with a null `place` and a sentinel token (a space followed by the epoch). Its
    parameter columns hold each trial's loss and example count, and it is carried through later epochs.
    """
    rates = np.outer(
        settings.rate_shares(epoch), [trial.learning_rate for trial in trials]
    )
    holdout_folds = np.array([trial.skipped_fold for trial in trials])
    param_cols = _param_column_names(len(trials))
    seed = settings.seed % 2**64
    batch_size = settings.batch_size
    weight_decay = settings.weight_decay

    def train_shard(shard_data: pa.Table, rows: pa.Table) -> pa.Table:
        shard_id = shard_data["number"][0].as_py()
        shard = Shard.from_bytes(shard_data["packed"][0].as_py()).shuffled(
            np.random.default_rng([seed, epoch, shard_id])
        )
        metrics_row = {
            "shard": shard_id,
            "token": f" {epoch}",
            **dict.fromkeys(param_cols, 0),
        }
        rows = pa.concat_tables(
            [rows.sort_by("place"), pa.Table.from_pylist([metrics_row], rows.schema)]
        )
        params = (
            np.column_stack([rows[name] for name in param_cols]).reshape(
                len(rows), -1, _CELLS
            )
            / _UNITS
        )
        local_state = TokenState(
            params[:, :, :-1],
            params[:, :, -1:],
            rows["idf"].to_numpy(),
            rows["holders"].to_numpy(),
        )
        params[-1, :, 0] = run_gradient_descent(
            shard, local_state, rates, holdout_folds, batch_size, weight_decay
        )
        params[-1, :, 1] = (shard.folds[:, None] != holdout_folds).sum(axis=0)
        updated = dict(
            zip(
                param_cols,
                np.rint(params * _UNITS).astype(np.int64).reshape(len(rows), -1).T,
            )
        )
        return pa.table(
            {name: updated.get(name, rows[name]) for name in rows.column_names}
        )

    grouped_shards = shards.select(col("shard").alias("number"), "packed").groupBy(
        "number"
    )
    return grouped_shards.cogroup(state.groupBy("shard")).applyInArrow(
        train_shard, state.schema.toNullable()
    )


def _build_fit_result(
    kept: dict[int, DataFrame], start: TokenModel | None, trials: int
) -> FitResult:
    """Materialize each retained epoch's mean weights, in thousandths. Tokens found only in `start` keep their weights."""
    sources = {**kept, 0: _load_initial_params(start, trials)} if start else kept
    epoch_states = (
        rows.withColumn("epoch", lit(epoch)) for epoch, rows in sources.items()
    )

    def mean_sql(epoch: int, trial: int, index: int) -> str:
        return f"try_divide(sum(if(epoch = {epoch}, cell_{trial * _CELLS + index}, 0)), count_if(epoch = {epoch}))"

    def aggregate_weight(epoch: int, trial: int, index: int) -> Column:
        value = (
            f"coalesce({mean_sql(epoch, trial, index)}, {mean_sql(0, trial, index)})"
            if start
            else mean_sql(epoch, trial, index)
        )
        return expr(f"int(rint({value} / {_UNITS // WEIGHTS_PER_LOGIT}))").alias(
            _weight_columns(epoch, trial)[index]
        )

    weights = starmap(
        aggregate_weight, product(kept, range(trials), range(len(WEIGHT_COLUMNS)))
    )
    loss_exprs = (
        f"zeroifnull(try_divide({mean_sql(max(kept), t, 0)}, {mean_sql(max(kept), t, 1)}))"
        for t in range(trials)
    )
    table = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), epoch_states
    ).groupBy("token")
    is_metrics_row = col("token").startswith(" ")
    table, observation = observe_metrics(
        table.agg(*weights, array(*map(expr, loss_exprs)).alias("losses")),
        size=weighted_row_count(when(~is_metrics_row, col("token"))),
        reports=collect_list(
            when(
                is_metrics_row,
                struct(col("token").cast("int").alias("epoch"), "losses"),
            )
        ),
    )
    table = materialize(table.filter(~is_metrics_row).drop("losses"), "weights")
    return FitResult(
        table,
        observation.get["size"],
        [list(losses) for _, losses in sorted(observation.get["reports"])],
    )


def train(
    examples: DataFrame,
    key: str,
    settings: TrainingSettings = TrainingSettings(),
    start: TokenModel | None = None,
    trials: Sequence[Trial] = (),
    keep_epochs: bool = False,
    volume: DataVolume | None = None,
) -> FitResult:
    """Fit softmax regression on the TF-IDF features of rows with a unique integer `key`, `text` and `true_class`.

    The inverse document frequencies are folded into the weights, so the model is applied to raw token counts.
    Training warm-starts from `start` if provided. With `trials`, one model is fitted per trial and the examples
    may have a `fold` column. With `keep_epochs`, weights are retained for every epoch instead of only the last.
    Passing `volume` skips the scan that counts the examples.
    """
    trials = trials or [Trial(settings.learning_rate)]
    checkpoints = {}
    num_examples, min_shards = count_examples_and_shards(
        examples, SHARD_EXAMPLES, volume
    )
    num_shards = settings.shards or max(
        min_shards, round(math.sqrt(num_examples / _SMALLEST_SHARD))
    )
    with temporary_tables(examples.sparkSession, "training") as store:
        shards = store(_build_shards(examples, key, settings.seed, num_shards))
        state = _init_state(shards, num_examples, start, len(trials))
        for epoch in range(1, settings.epochs + 1):
            updated_state, is_last_epoch = (
                _epoch(shards, state, trials, settings, epoch),
                epoch == settings.epochs,
            )
            if not is_last_epoch and (keep_epochs or epoch % _EPOCHS_PER_QUERY == 0):
                updated_state = store(updated_state)
            if is_last_epoch or keep_epochs:
                checkpoints[epoch] = updated_state
            state = _average_shard_params(updated_state, len(trials))
        fit = _build_fit_result(checkpoints, start, len(trials))
    for epoch, losses in enumerate(fit.losses, 1):
        log.info(
            "epoch %d of %d: mean training loss %s",
            epoch,
            settings.epochs,
            np.round(losses, 4),
        )
    return fit
