"""Score texts with a hashed maximum-entropy language model trained on the corpus.

``P(word | history) = P(slot | history) * P(word | slot)``. The first factor is the fixed-size model
in ``kernels.maxent``. The second comes from exact word counts, which stay in a DataFrame: only the
most frequent words are broadcast to tasks, and the rest are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm.corpus import build_output_schema
from fleetsift.llm.kernels.maxent import (
    BRANCHING_FACTOR,
    RARE_SLOT,
    NUM_SLOTS,
    MaxEntModel,
    assign_slots,
    hash_context_features,
    tokenize,
)
from fleetsift.llm.kernels.ragged import (
    lengths_to_offsets,
    build_list_array,
    row_sums,
    split_batches_by_size,
)
from fleetsift.llm.kernels.words import TokenizedBatch, hash_words
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize, working_tables

# Additive smoothing, applied to every word count and to one extra entry for all unseen words.
SMOOTHING = 0.1

MAX_LEXICON_SIZE = 250_000
WEIGHT_ROWS = 1 << 16
TRAINING_STEPS = 4

# Weight updates are split into this many blocks so that they can be aggregated in parallel.
_NUM_WEIGHT_BLOCKS = 1024

# Each task pre-aggregates word counts over this many batches before emitting them to Spark.
_BATCHES_PER_COUNT = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` has columns ``word, count``. ``lexicon`` holds the hashes, counts and slots of the
    most frequent words.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: dict[str, np.ndarray]
    slot_model: MaxEntModel


def train_language_model(
    docs: DataFrame,
    steps: int = TRAINING_STEPS,
    weight_rows: int = WEIGHT_ROWS,
    frequent_words: int = MAX_LEXICON_SIZE,
) -> LanguageModel:
    """Count all tokens, then train the weights for one epoch over all documents.

    Documents are hashed into ``steps`` shards. For each shard, every task runs gradient descent on
    its partition from the same initial weights. Spark then averages the updates to each weight
    row, weighted by how often each task saw that row. The weights therefore depend slightly on the
    input partitioning. ``weight_rows`` and ``frequent_words`` limit the size of the collected and
    broadcast data.

    Texts are lowercased, split on ASCII whitespace and given an end-of-text token, which is the
    only token of a null or empty text. Duplicate rows are each counted. A model trained on no
    documents scores every text as 0.
    """
    texts = docs.select("text")
    with working_tables(docs.sparkSession, "language-model"):
        partial_counts = texts.mapInArrow(_count_tokens, "word binary, count bigint")
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        weights = np.zeros((weight_rows, BRANCHING_FACTOR), np.float32)
        model = _build_model(
            materialize(counts, "word-counts"), frequent_words, weights
        )
        update_counts = np.zeros(weight_rows)
        for step in range(steps):
            shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step)
            _run_gradient_descent(shard, model.lexicon, model.slot_model, update_counts)
    return model


def save_language_model(model: LanguageModel, path: str) -> None:
    """Write the model to a new directory so that later sessions can load it for scoring."""
    model.counts.write.parquet(f"{path}/counts")
    weights = model.slot_model.weights.tobytes()
    frequent_words = len(model.lexicon["hash"])
    parameters = pa.table({"weights": [weights], "frequent_words": [frequent_words]})
    model.counts.sparkSession.createDataFrame(parameters).write.parquet(
        f"{path}/parameters"
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    parameters = spark.read.parquet(f"{path}/parameters").first()
    weights = np.frombuffer(parameters.weights, np.float32).reshape(
        -1, BRANCHING_FACTOR
    )
    return _build_model(
        spark.read.parquet(f"{path}/counts"), parameters.frequent_words, weights
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row.

    ``score`` is the log10 probability of the text under the model, and ``base_score`` is the same
    under the smoothed unigram counts alone. ``n_known`` counts the tokens seen in training.

    Scores depend only on the text, so null ids and duplicate rows are allowed. Null texts are
    treated as empty and long texts are not truncated. Other columns are ignored, and empty input
    gives an empty result.
    """
    total = _smoothed_total(model.n_tokens, model.n_distinct)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, vars(model.slot_model))
    )
    score_fields = "n_tokens bigint, log_counts double, lift double, rare array<binary>"
    scored = docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, shared),
        build_output_schema(docs, "doc_id", score_fields),
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )
    rare_word_stats = (
        lookup(
            scored.select("row", F.explode("rare").alias("word")),
            model.counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    n_tokens = F.col("n_tokens")
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("rare_gain")
        - n_tokens * F.log10(F.lit(total))
    )
    score = base_score + F.col("lift")
    return (
        scored.withColumn("n_frequent", n_tokens - F.size("rare"))
        .drop("rare")
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.zeroifnull("n_rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
    )


def _build_model(
    counts: DataFrame, frequent_words: int, weights: np.ndarray
) -> LanguageModel:
    n_distinct, n_tokens = counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    lexicon = _build_lexicon(counts, frequent_words)
    total = _smoothed_total(n_tokens, n_distinct)
    slot_counts = np.bincount(
        lexicon["slot"], lexicon["count"] + SMOOTHING, NUM_SLOTS
    ).astype(float)
    slot_counts[RARE_SLOT] = max(total - slot_counts.sum(), SMOOTHING)
    return LanguageModel(
        counts, n_tokens, n_distinct, lexicon, MaxEntModel(weights, slot_counts / total)
    )


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(split_batches_by_size(batches, "text"), _BATCHES_PER_COUNT):
        batch_counts = pa.concat_tables(
            pa.table(
                {
                    "word": tokens.vocabulary.cast(pa.binary()),
                    "n": np.bincount(tokens.codes),
                }
            )
            for tokens in (tokenize(batch["text"]) for batch in group)
        )
        totals = batch_counts.group_by("word", use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from totals.rename_columns({"n_sum": "count"}).select(
            ["word", "count"]
        ).to_batches()


def _build_lexicon(counts: DataFrame, max_size: int) -> dict[str, np.ndarray]:
    """Return up to ``max_size`` of the most frequent words, sorted by hash.

    Words tied on count are either all included or all excluded.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_size).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_size
    ]
    min_count = int(top_counts.min(initial=np.iinfo(np.int64).max))
    top_words = counts.filter(F.col("count") >= min_count).toArrow().sort_by("word")
    hashes = hash_words(top_words["word"].combine_chunks())
    word_counts = top_words["count"].to_numpy()
    order = np.argsort(hashes)
    return {
        "hash": hashes[order],
        "count": word_counts[order],
        "slot": assign_slots(word_counts)[order],
    }


def _encode_tokens(
    tokens: TokenizedBatch, lexicon: dict[str, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each token's features, slot and count. Words not in the lexicon have count 0."""
    hashes = hash_words(tokens.vocabulary)
    indices = np.searchsorted(lexicon["hash"], hashes)
    found = indices < len(lexicon["hash"])
    found[found] = lexicon["hash"][indices[found]] == hashes[found]
    slots = np.full(len(hashes), RARE_SLOT)
    counts = np.zeros(len(hashes), np.int64)
    slots[found], counts[found] = (
        lexicon["slot"][indices[found]],
        lexicon["count"][indices[found]],
    )
    return (
        hash_context_features(tokens, hashes[tokens.codes]),
        slots[tokens.codes],
        counts[tokens.codes],
    )


def _run_gradient_descent(
    texts: DataFrame,
    lexicon: dict[str, np.ndarray],
    model: MaxEntModel,
    update_counts: np.ndarray,
) -> None:
    """Run one training step, modifying the weights and ``update_counts`` in place.

    ``update_counts`` accumulates how often each weight row was seen, averaged over tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(
        (lexicon, vars(model), update_counts)
    )
    schema = "block int, tasks bigint, sums binary"
    block_totals = (
        texts.mapInArrow(partial(_compute_local_updates, shared), schema)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_sum_block_updates, schema)
        .collect()
    )
    shared.destroy()
    for block, n_tasks, sums in block_totals:
        sums = np.frombuffer(sums, np.float32).reshape(-1, 1 + BRANCHING_FACTOR)
        model.weights[block::_NUM_WEIGHT_BLOCKS] += sums[:, 1:] / np.maximum(
            sums[:, :1], 1
        )
        update_counts[block::_NUM_WEIGHT_BLOCKS] += sums[:, 0] / n_tasks


def _compute_local_updates(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield each weight row's update count and count-weighted delta."""
    lexicon, initial_params, initial_counts = shared.value
    model = MaxEntModel(initial_params["weights"].copy(), initial_params["priors"])
    update_counts = initial_counts.copy()
    for batch in split_batches_by_size(batches, "text"):
        features, slots, _ = _encode_tokens(tokenize(batch["text"]), lexicon)
        model.learn(features, slots, update_counts)
    local_counts = (update_counts - initial_counts).astype(np.float32)[:, np.newaxis]
    if local_counts.any():
        sums = np.hstack(
            [local_counts, local_counts * (model.weights - initial_params["weights"])]
        )
        yield _build_block_batch(
            [
                (block, 1, sums[block::_NUM_WEIGHT_BLOCKS])
                for block in range(_NUM_WEIGHT_BLOCKS)
            ]
        )


def _sum_block_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches_by_size(batches, "sums")
        for row in batch.to_pylist()
    )
    for block, updates in groupby(rows, key=lambda row: row["block"]):
        n_tasks, sums = 0, np.float64(0)
        for update in updates:
            n_tasks = n_tasks + update["tasks"]
            sums = sums + np.frombuffer(update["sums"], np.float32)
        yield _build_block_batch([(block, n_tasks, sums.astype(np.float32))])


def _build_block_batch(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    blocks, task_counts, sums = zip(*rows)
    sums = [block_sums.tobytes() for block_sums in sums]
    return pa.record_batch(
        {"block": pa.array(blocks, pa.int32()), "tasks": task_counts, "sums": sums}
    )


def _score_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each text with its rare words treated as unseen, and emit them for a later lookup."""
    lexicon, parameters = shared.value
    model = MaxEntModel(**parameters)
    for batch in split_batches_by_size(batches, "text"):
        tokens = tokenize(batch["text"])
        features, slots, counts = _encode_tokens(tokens, lexicon)
        rare_words = tokens.vocabulary.take(tokens.codes[counts == 0]).cast(pa.binary())
        starts = tokens.bounds[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "log_counts": np.add.reduceat(np.log10(counts + SMOOTHING), starts),
                "lift": np.add.reduceat(model.log10_lift(features, slots), starts),
                "rare": build_list_array(
                    rare_words, lengths_to_offsets(row_sums(counts == 0, tokens.bounds))
                ),
            }
        )
