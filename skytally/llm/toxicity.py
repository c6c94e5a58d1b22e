"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal
(McMahan et al., "Ad click prediction: a view from the trenches", 2013).

Feature counting and selection run once over all examples. Each task then trains online on its own partition, and the
updates are merged between passes (following McDonald, Hall and Mann's iterative parameter mixing). The L1 penalty
keeps the weights sparse, so the model is small enough to broadcast.
Features use the full 64-bit hash: in a smaller space, long non-toxic texts would collide with toxic features by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    SortedHashes,
    to_list_array,
    factorize,
    lengths_to_offsets,
    combine_hashes,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
)
from skytally.llm.blocks import (
    Columns,
    annotate_in_blocks,
    text_blocks,
    total_text_bytes,
)
from skytally.llm.shards import (
    hash_to_bucket,
    packet_schema,
    build_packets,
    unpack_packets,
)
from skytally.llm.words import ALPHANUMERIC, Words, hash_slices
from skytally.sources.files import checkpoint

# Word-pair distances used in addition to unigrams: bigrams, and skip-grams that skip one or two words.
_SKIPGRAM_DISTANCES = (1, 2, 3)
# Word prefixes of these byte lengths act as stems, so that weights generalise across inflections.
_STEM_BYTES = (4, 6, 8, 10)
# The bias is stored with the weights under the smallest hash, so it always sorts first.
_BIAS_HASH = np.uint64(0)
_COUNTS_SCHEMA = packet_schema(features="bigint", texts="int", repeated="boolean")
_BUCKETS_PER_TASK = 4
_UPDATES_SCHEMA = "coordinate bigint, z double, n double, curvature double, weight double, absorbed double"
_ROUNDING_TOLERANCE = 1e-9
# Line search steps from the mean of the per-task weights towards the estimated joint optimum.
_STEP_SIZES = (0.0, 0.25, 0.5, 0.75, 1.0)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, where `n` is the sum of
    squared gradients. A weight is zero until its accumulated gradient `|z|` exceeds `l1`. The bias has no L1 penalty.

    A feature is selected if the number of toxic examples containing it differs from chance by more than `admission`
    standard deviations. Otherwise the many common words in a long text would outweigh its few toxic terms.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    admission: float = 3.0

    def admits(self, counts: np.ndarray) -> np.ndarray:
        """Return a feature selection mask, given non-toxic (row 0) and toxic (row 1) document frequencies."""
        doc_freq = counts.sum(axis=0)
        toxic_rate = counts[1, 0] / doc_freq[0]
        feature_rate = doc_freq / doc_freq[0]
        variance = doc_freq * (1 - feature_rate) * toxic_rate * (1 - toxic_rate)
        return (counts[1] - doc_freq * toxic_rate) ** 2 > np.maximum(
            self.admission**2 * variance, _ROUNDING_TOLERANCE
        )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL state. The first coordinate must be the bias."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        thresholded_z[0] = z[0]
        return -thresholded_z / self.inertia(n)

    def inertia(self, n: np.ndarray) -> np.ndarray:
        """Return the inverse learning rate plus `l2`: the change in `z` needed to move a weight by one."""
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def learn(
        self, z: np.ndarray, n: np.ndarray, active_indices: np.ndarray, label: int
    ) -> float:
        """Update `z` and `n` in place for one example and return its gradient. `active_indices` starts with the bias."""
        old_z = z[active_indices]
        old_n = n[active_indices]
        weights = self.weights(old_z, old_n)
        gradient = _sigmoid(weights.sum()) - label
        n[active_indices] = new_n = old_n + gradient**2
        z[active_indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        return gradient


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of sorted feature hashes and their weights. The first entry is the bias."""

    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    passes: int = 4,
    epochs: int = 2,
    max_examples: int = 40_000,
    max_weights: int = 200_000,
    task_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    In each of the `passes`, every task trains for `epochs` epochs on its partition, then the task states are merged.
    At most `max_examples` labels are sampled, by id hash. Other label values and labels without a document are ignored,
    and examples are deduplicated. If L1 leaves more than `max_weights` weights, those with the largest `|z|` are kept.
    With no examples, every text scores 0. The model does not depend on row order or input partitioning.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .dropna()
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = checkpoint(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    num_tasks = math.ceil(total_text_bytes(examples) / task_bytes)
    if not num_tasks:
        return ToxicityModel(np.array([_BIAS_HASH]), np.array([-np.inf]))
    partitioned_df = examples.withColumn("draw", F.xxhash64("text")).withColumn(
        "task", F.pmod("draw", F.lit(num_tasks))
    )

    features = _select_features(partitioned_df, config, _BUCKETS_PER_TASK * num_tasks)
    encoded_df = checkpoint(
        _with_feature_indices(partitioned_df, features).drop("text")
    )
    z, n = np.zeros((2, len(features)))
    for _ in range(passes):
        z, n = _run_parameter_mixing_pass(encoded_df, z, n, config, epochs)
    weights = config.weights(z, n)
    top_indices = 1 + np.argsort(-np.abs(z[1:]), kind="stable")[:max_weights]
    selected_indices = np.append(0, np.sort(top_indices[weights[top_indices] != 0]))
    return ToxicityModel(features[selected_indices], weights[selected_indices])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`: 1 if `score >= threshold`, else 0.

    The score depends only on the text. Null texts and texts with no words are scored using only the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def score_block(texts: pa.Array) -> Columns:
        features, weights = broadcast_model.value
        active_indices, offsets = _active_feature_indices(texts, SortedHashes(features))
        scores = _sigmoid(row_sums(weights[active_indices], offsets))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return annotate_in_blocks(docs, score_block, "score double, predicted int")


def _select_features(
    partitioned_df: DataFrame, config: FtrlConfig, num_buckets: int
) -> np.ndarray:
    """Return the sorted hashes of the bias and of features that occur more than once and correlate with the label."""
    label_counts = dict(partitioned_df.groupBy("label").count().collect())

    def count_features(examples: pa.Table) -> pa.Table:
        labels = examples["label"].to_numpy()
        texts = examples["text"].combine_chunks()
        return pa.concat_tables(
            _build_feature_count_packets(
                texts.filter(labels == label), label, num_buckets
            )
            for label in {*labels.tolist()}
        )

    def filter_features(packets: pa.Table) -> pa.Table:
        labels, features, doc_freq, is_repeated = unpack_packets(
            packets, "features", "texts", "repeated"
        )
        first_indices, codes = factorize(features)
        counts = np.array(
            [np.bincount(codes, doc_freq * (labels == label)) for label in (0, 1)]
        )
        # Most features occur only once and cannot generalise, so drop them.
        recurring_codes = np.flatnonzero(np.bincount(codes, 1 + is_repeated) > 1)
        is_significant = config.admits(
            np.column_stack(
                [
                    [label_counts.get(0, 0), label_counts.get(1, 0)],
                    counts[:, recurring_codes],
                ]
            )
        )
        return pa.table(
            {"feature": features[first_indices[recurring_codes[is_significant[1:]]]]}
        )

    counts_df = partitioned_df.groupBy("task").applyInArrow(
        count_features, _COUNTS_SCHEMA
    )
    selected_features = (
        counts_df.groupBy("target")
        .applyInArrow(filter_features, "feature bigint")
        .toArrow()
    )
    return sorted_distinct(
        np.append(_BIAS_HASH, selected_features["feature"].to_numpy().view(np.uint64))
    )


def _build_feature_count_packets(
    texts: pa.Array, label: int, num_buckets: int
) -> pa.Table:
    """Build shuffle packets, tagged with `label`, holding each feature's document frequency and `repeated` flag."""
    doc_features, repeated_features = [], []
    for block in text_blocks(texts):
        hashes, row_indices = _extract_hashed_features(texts[block])
        first_indices, codes = factorize(
            combine_hashes(hashes, row_indices.view(np.uint64))
        )
        doc_features.append(hashes[first_indices])
        repeated_features.append(
            sorted_distinct(doc_features[-1][np.bincount(codes) > 1])
        )
    doc_features = np.concatenate(doc_features)
    doc_features.sort()
    offsets = run_offsets(doc_features)
    features = doc_features[offsets[:-1]]
    doc_freq = np.diff(offsets).astype(np.int32)
    is_repeated = doc_freq > 1
    is_repeated[np.searchsorted(features, np.concatenate(repeated_features))] = True
    # Pack the many single-occurrence features separately, so that their constant counts compress well.
    columns = {
        "features": features.view(np.int64),
        "texts": doc_freq,
        "repeated": is_repeated,
    }
    return pa.concat_tables(
        build_packets(
            label,
            hash_to_bucket(features[mask], num_buckets),
            **{name: array[mask] for name, array in columns.items()},
        )
        for mask in (~is_repeated, is_repeated)
    )


def _with_feature_indices(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Add a `present` column holding each text's active features as indices into `features`."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(
        SortedHashes(features)
    )

    def encode_block(texts: pa.Array) -> Columns:
        active_indices, offsets = _active_feature_indices(
            texts, broadcast_features.value
        )
        return {"present": to_list_array(active_indices.astype(np.int32), offsets)}

    return annotate_in_blocks(examples, encode_block, "present array<int>")


def _run_parameter_mixing_pass(
    encoded_df: DataFrame, z: np.ndarray, n: np.ndarray, config: FtrlConfig, epochs: int
) -> tuple[np.ndarray, ...]:
    """Train each partition from the broadcast `z` and `n`, then merge each coordinate across the tasks that updated it.

    Updates to a rare feature are additive, as they would be within one task. Every task fits a common feature on its
    own, so summing would overshoot and the mean weight is correct. For a quadratic loss, the joint optimum lies between
    the two, and approaches the mean as the loss curvature grows relative to `FtrlConfig.inertia`.

    That estimate treats coordinates as independent. When many features correct the same error, it overshoots further
    with every pass, so a line search picks the step that minimises the loss over all examples.
    """
    broadcast_state = encoded_df.sparkSession.sparkContext.broadcast((z, n))
    updates_df = encoded_df.groupBy("task").applyInArrow(
        lambda examples: _train_partition(
            examples, *broadcast_state.value, config, epochs
        ),
        _UPDATES_SCHEMA,
    )
    merged_df = updates_df.groupBy("coordinate").agg(
        *map(F.sum, ("z", "n", "curvature")), F.avg("weight"), F.avg("absorbed")
    )
    updated_indices, delta_z, delta_n, curvature, mean_weight, mean_shrinkage = (
        column.to_numpy() for column in merged_df.toArrow().columns
    )
    n = n.copy()
    n[updated_indices] += delta_n
    inverse_rate = config.inertia(n[updated_indices])
    summed_z = z[updated_indices] + delta_z
    averaged_z = mean_shrinkage - mean_weight * inverse_rate
    candidate_states = np.tile(z, (len(_STEP_SIZES), 1))
    candidate_states[:, updated_indices] = averaged_z + np.outer(
        _STEP_SIZES, (summed_z - averaged_z) * inverse_rate / (inverse_rate + curvature)
    )
    losses = _compute_logistic_losses(
        encoded_df, np.array([config.weights(state, n) for state in candidate_states])
    )
    return candidate_states[losses.round(6).argmin()], n


def _compute_logistic_losses(
    encoded_df: DataFrame, candidate_weights: np.ndarray
) -> np.ndarray:
    """Return the total logistic loss over all examples for each row of `candidate_weights`."""
    broadcast_weights = encoded_df.sparkSession.sparkContext.broadcast(
        candidate_weights
    )

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            active_indices, signs = (
                batch["present"].flatten().to_numpy(),
                1 - 2 * batch["label"].to_numpy(),
            )
            offsets = lengths_to_offsets(batch["present"].value_lengths().to_numpy())
            losses = [
                np.logaddexp(
                    0, signs * row_sums(weights[active_indices], offsets)
                ).sum()
                for weights in broadcast_weights.value
            ]
            yield pa.record_batch({"candidate": np.arange(len(losses)), "loss": losses})

    partial_losses = encoded_df.select("present", "label").mapInArrow(
        sum_batch_losses, "candidate bigint, loss double"
    )
    totals = (
        partial_losses.groupBy("candidate").agg(F.sum("loss").alias("loss")).toArrow()
    )
    return totals.sort_by("candidate")["loss"].to_numpy()


def _train_partition(
    examples: pa.Table,
    old_z: np.ndarray,
    old_n: np.ndarray,
    config: FtrlConfig,
    epochs: int,
) -> pa.Table:
    """Run FTRL on one partition. Return each active coordinate's updates, new weight and L1 shrinkage (`absorbed`)."""
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    feature_rows = [
        active_indices.values.to_numpy() for active_indices in examples["present"]
    ]
    z = old_z.copy()
    n = old_n.copy()
    curvature = np.zeros(len(old_z))
    for _ in range(epochs):
        for active_indices, label in zip(feature_rows, examples["label"].to_pylist()):
            error = abs(config.learn(z, n, active_indices, label))
            curvature[active_indices] += error * (1 - error)
    updated_indices = sorted_distinct(np.concatenate(feature_rows)).astype(np.int64)
    weights = config.weights(z, n)
    shrinkage = z + weights * config.inertia(n)
    updates = {
        "z": z - old_z,
        "n": n - old_n,
        "curvature": curvature,
        "weight": weights,
        "absorbed": shrinkage,
    }
    return pa.table(
        {"coordinate": updated_indices}
        | {name: array[updated_indices] for name, array in updates.items()}
    )


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every feature occurrence in `texts`."""
    words = Words(texts, ALPHANUMERIC, fold_case=True)
    row_indices = offsets_to_row_indices(words.offsets)
    feature_groups = [(words.hashes, row_indices)]
    for stem_bytes in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= stem_bytes)
        feature_groups.append(
            (
                ~hash_slices(
                    words.data,
                    words.starts[word_indices],
                    words.starts[word_indices] + stem_bytes,
                ),
                row_indices[word_indices],
            )
        )
    for distance in _SKIPGRAM_DISTANCES:
        pair_starts = np.flatnonzero(words.room > distance)
        feature_groups.append(
            (
                combine_hashes(
                    words.hashes[pair_starts] + distance,
                    words.hashes[pair_starts + distance],
                ),
                row_indices[pair_starts],
            )
        )
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _active_feature_indices(
    texts: pa.Array, vocabulary: SortedHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted feature indices, starting with the bias, as a flat array and row offsets."""
    hashes, row_indices = _extract_hashed_features(texts)
    feature_indices = vocabulary.find(hashes)
    matched = np.flatnonzero(feature_indices >= 0)
    packed_pairs = sorted_distinct(
        np.append(
            row_indices[matched] << 32 | feature_indices[matched],
            np.arange(len(texts)) << 32,
        )
    )
    return packed_pairs & 0xFFFFFFFF, lengths_to_offsets(
        np.bincount(packed_pairs >> 32)
    )


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logits))
