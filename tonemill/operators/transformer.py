"""Scoring and distributed full fine-tuning of stored transformer model versions.

A version consists of a `tokenizer.json` and tensors. If it also has a `model.onnx`, scoring uses ONNX Runtime. Tasks
load the model from shared storage, so it only has to fit in executor memory and its weights bypass the driver.
The `tokenizers` and `onnxruntime` packages are required only on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from tonemill.errors import DataError
from tonemill.functions.labels import CLASS_NAMES, CLASSES
from tonemill.operators.encoder_network import (
    AdamW,
    EncoderPass,
    Tensors,
    bucket_by_length,
    train_epoch,
)
from tonemill.operators.encoding import SEQUENCE_LENGTH
from tonemill.operators.scoring import BATCH_SIZE, BatchModel
from tonemill.operators.splits import draw
from tonemill.operators.training import (
    TrainingSettings,
    DataVolume,
    count_examples_and_shards,
)
from tonemill.parallelism import repartition_if_small
from tonemill.runtime import (
    MaterializedData,
    observe_metrics,
    share,
    register_pickle_by_value,
    temporary_tables,
)

register_pickle_by_value(__name__)

TOKENIZER = "tokenizer.json"
GRAPH = "model.onnx"
MAX_LENGTH = 512
SHARD_EXAMPLES = 4_000
FINE_TUNING = TrainingSettings(epochs=3, batch_size=16, learning_rate=0.005)

# Shard tensors are averaged in blocks of BLOCK_WEIGHTS weights, by a tree aggregation merging FAN_IN blocks per task.
BLOCK_WEIGHTS = 1 << 16
FAN_IN = 32

_STATE = ("weights", "means", "squares")
_BLOCKS = "shard long, tensor_name string, dims array<long>, block long, examples long, loss double, state array<float>"


def _load_tensors(location: str, column: str = "weights") -> Tensors:
    table = pq.read_table(location, columns=["tensor_name", "dims", column])
    rows = zip(
        table["tensor_name"].to_pylist(), table["dims"].to_pylist(), table[column]
    )
    return {name: np.array(values.values).reshape(dims) for name, dims, values in rows}


def _load_files(location: str) -> dict[str, bytes]:
    return dict(
        zip(
            *pq.read_table(location, columns=["file_name", "file_bytes"])
            .to_pydict()
            .values()
        )
    )


def _make_encoder(tokenizer_bytes: bytes) -> Callable[[list[str]], list[list[int]]]:
    """Return a function that encodes texts as token IDs, right-truncated to the model's maximum length."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    if not tokenizer.truncation:
        tokenizer.enable_truncation(MAX_LENGTH)
    # encode_batch_fast skips computing token offsets. Passing one text at a time keeps it on the task's thread.
    return lambda texts: [tokenizer.encode_batch_fast([text])[0].ids for text in texts]


def open_scorer(
    files_location: str, tensors_location: str
) -> Callable[[list[str]], np.ndarray]:
    """Load the model and return a single-threaded function that maps texts to logits."""
    files = _load_files(files_location)
    encode = _make_encoder(files[TOKENIZER])
    if GRAPH in files:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session, tensors = onnxruntime.InferenceSession(files[GRAPH], options), None
    else:
        session, tensors = None, _load_tensors(tensors_location)

    def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        if session is None:
            return EncoderPass(tensors, ids, mask).logits
        return session.run(
            ["logits"], {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
        )[0]

    def score(texts: list[str]) -> np.ndarray:
        logits = np.zeros((len(texts), len(CLASSES)))
        for indices, ids, mask in bucket_by_length(encode(texts)):
            logits[indices] = compute_logits(ids, mask)
        return logits

    return score


@dataclass
class _TransformerLabeler:
    files_location: str
    tensors_location: str
    score: Callable[[list[str]], np.ndarray] | None = None

    def __call__(self, texts: list[str]) -> list[str]:
        self.score = self.score or open_scorer(
            self.files_location, self.tensors_location
        )
        return [CLASS_NAMES[index] for index in self.score(texts).argmax(axis=1)]


@dataclass(frozen=True, eq=False)
class Transformer:
    """A model version's files (`file_name`, `file_bytes`) and tensors (`tensor_name`, `dims`, `weights`)."""

    files: MaterializedData
    tensors: MaterializedData
    batch_size: int = BATCH_SIZE

    def with_logits(self, rows: DataFrame, text: str) -> DataFrame:
        load_scorer = partial(open_scorer, self.files.location, self.tensors.location)
        return BatchModel(load_scorer, self.batch_size).with_logits(rows, text)

    def labeler(self) -> Callable[[list[str]], list[str]]:
        """Return a function that maps texts to class names. Each task loads the model lazily on the first call."""
        return _TransformerLabeler(self.files.location, self.tensors.location)


def load_transformer(files: DataFrame, tensors: DataFrame) -> Transformer | None:
    """Load a model version. Return None unless it has a tokenizer and either an ONNX graph or tensors."""
    files, file_metrics = observe_metrics(
        files.select("file_name", "file_bytes"), names=collect_set("file_name")
    )
    tensors, tensor_metrics = observe_metrics(
        tensors.select("tensor_name", "dims", "weights"), tensors=count("*")
    )
    model = Transformer(share(files, "model-files"), share(tensors, "model-tensors"))
    file_names = file_metrics.get["names"]
    return (
        model
        if TOKENIZER in file_names
        and (GRAPH in file_names or tensor_metrics.get["tensors"])
        else None
    )


def read_tokenizer_file(files: DataFrame) -> bytes:
    """Return the contents of a model version's tokenizer file. Raise DataError if it is missing."""
    row = files.filter(col("file_name") == TOKENIZER).select("file_bytes").first()
    if row is None:
        raise DataError(f"the version has no {TOKENIZER}")
    return bytes(row.file_bytes)


def _tokenizer_with_truncation(files: DataFrame, length: int) -> DataFrame:
    """Return only the tokenizer row, configured to truncate at `length` tokens so that serving matches training."""
    config = json.loads(read_tokenizer_file(files))
    config["truncation"] = {
        "direction": "Right",
        "max_length": length,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    return files.filter(col("file_name") == TOKENIZER).withColumn(
        "file_bytes", lit(json.dumps(config).encode())
    )


def _encode_examples(examples: DataFrame, files_location: str) -> DataFrame:
    """Replace the `text` column with its token `ids`."""

    @arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _make_encoder(_load_files(files_location)[TOKENIZER])
        for texts in batches:
            yield pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))

    return (
        repartition_if_small(examples).withColumn("ids", tokenize("text")).drop("text")
    )


def _train_shards(
    sharded: DataFrame, model: Transformer, settings: TrainingSettings, epoch: int
) -> DataFrame:
    """Train each shard for one epoch and return its weights and optimiser state in the _BLOCKS schema."""
    tensors_location = model.tensors.location
    rates = settings.learning_rate * settings.rate_shares(epoch)
    seed = settings.seed % 2**64
    batch_size = settings.batch_size
    weight_decay = settings.weight_decay

    def train_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        rows = rows.sort_by("key").take(
            np.random.default_rng([seed, epoch, shard]).permutation(len(rows))
        )
        state = [_load_tensors(tensors_location, column) for column in _STATE]
        optimiser = AdamW(
            *state,
            steps=(epoch - 1) * math.ceil(len(rows) / batch_size),
            weight_decay=weight_decay,
        )
        loss = train_epoch(
            optimiser,
            rows["ids"].to_numpy(),
            rows["true_class"].to_numpy(),
            rates,
            batch_size,
        ) / len(rows)
        blocks = []
        for name, tensor in optimiser.tensors.items():
            flat = np.stack([part[name].ravel() for part in state], dtype=np.float32)
            metadata = {
                "shard": shard,
                "tensor_name": name,
                "dims": tensor.shape,
                "examples": len(rows),
                "loss": loss,
            }
            for offset in range(0, tensor.size, BLOCK_WEIGHTS):
                blocks.append(
                    {
                        **metadata,
                        "block": offset,
                        "state": flat[:, offset : offset + BLOCK_WEIGHTS].ravel(),
                    }
                )
        return pa.Table.from_pylist(blocks)

    return sharded.groupBy("shard").applyInArrow(train_shard, _BLOCKS)


def _average_block(blocks: pa.Table) -> pa.Table:
    """Average one block across a group of shards, weighted by example count and summed in a deterministic order."""
    blocks = blocks.sort_by("shard")
    counts = blocks["examples"].to_numpy()
    states = np.stack(blocks["state"].to_numpy())
    (first,) = (
        blocks.select(["shard", "tensor_name", "dims", "block"]).slice(0, 1).to_pylist()
    )
    means = {
        "loss": np.average(blocks["loss"], 0, counts),
        "state": np.float32(np.average(states, 0, counts)),
    }
    return pa.Table.from_pylist(
        [
            {
                **first,
                **means,
                "shard": first["shard"] // FAN_IN,
                "examples": counts.sum(),
            }
        ]
    )


def _average_shard_states(blocks: DataFrame, shards: int) -> DataFrame:
    """Tree-aggregate the blocks into one row per tensor, with the _STATE columns and `loss` averaged across shards."""
    while shards > 1:
        branches = blocks.withColumn("branch", floor(col("shard") / FAN_IN))
        blocks = branches.groupBy("tensor_name", "block", "branch").applyInArrow(
            _average_block, _BLOCKS
        )
        shards = math.ceil(shards / FAN_IN)
    length = (size("state") / len(_STATE)).cast("int")
    state_slices = (
        F.slice("state", i * length + 1, length).alias(name)
        for i, name in enumerate(_STATE)
    )
    sorted_blocks = sort_array(collect_list(struct("block", *state_slices)))
    state_cols = (flatten(sorted_blocks[name]).alias(name) for name in _STATE)
    return blocks.groupBy("tensor_name", "dims").agg(
        *state_cols, F.max("loss").alias("loss")
    )


def fine_tune(
    examples: DataFrame,
    key: str,
    start: Transformer,
    settings: TrainingSettings = FINE_TUNING,
    length: int = SEQUENCE_LENGTH,
    volume: DataVolume | None = None,
) -> Iterator[tuple[Transformer, float]]:
    """Train all weights on rows with a unique `key`, `text` and `true_class`. Yield each epoch's model and mean loss.

    Examples are tokenized once and hash-partitioned into bounded shards. In each epoch, all shards run AdamW from the
    same weights and moments and Spark averages both, so one optimiser and learning-rate schedule span the whole run.
    """
    if not 2 <= length <= MAX_LENGTH:
        raise ValueError(f"a sequence has 2 to {MAX_LENGTH} ids")
    if start.tensors.rows.isEmpty():
        raise DataError("the version has no tensors to train from")
    _, min_shards = count_examples_and_shards(examples, SHARD_EXAMPLES, volume)
    num_shards = settings.shards or min_shards
    shard = (
        pmod(draw(key, settings.seed, lit("shard")), lit(num_shards))
        .cast("int")
        .alias("shard")
    )
    zero_moments = dict.fromkeys(
        _STATE[1:], array_repeat(lit(0).cast("float"), size("weights"))
    )
    files = share(_tokenizer_with_truncation(start.files.rows, length), "model-files")
    model = Transformer(
        files, share(start.tensors.rows.withColumns(zero_moments), "model-tensors")
    )
    with temporary_tables(examples.sparkSession, "fine-tuning") as store:
        encoded = store(
            _encode_examples(
                examples.select(shard, col(key).alias("key"), "true_class", "text"),
                files.location,
            )
        )
        # Shards are small but take seconds to train, so give each its own task instead of coalescing them by size.
        sharded = encoded.repartitionById(num_shards, "shard")
        for epoch in range(1, settings.epochs + 1):
            blocks = _train_shards(sharded, model, settings, epoch)
            state, observation = observe_metrics(
                _average_shard_states(blocks, num_shards), loss=F.max("loss")
            )
            model = Transformer(files, share(state.drop("loss"), "model-tensors"))
            yield model, observation.get["loss"]
