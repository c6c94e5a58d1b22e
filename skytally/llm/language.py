"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Confidence scores and the rejection threshold are calibrated on a 10% holdout set, using models trained on the
remaining texts. The final models are then estimated from all texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm import kneser_ney
from skytally.llm.arrays import to_list_array, factorize, row_sums
from skytally.llm.blocks import Columns, annotate_in_blocks, text_blocks
from skytally.sources.files import checkpoint

UNDETERMINED = "und"

_BLOCK_BYTES = 2 << 20
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 5)]
# Beyond about this many characters, variation in cross-entropy comes more from topic than from sampling noise.
_SATURATION_LENGTH = 1000


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their calibration parameters.

    `typical` is each language's mean cross-entropy on its own holdout texts. A text is rejected if its normalised
    excess over that mean is above `max_excess`. `sharpness` scales cross-entropy differences into log odds.
    """

    tables: kneser_ney.Models
    typical: dict[str, float]
    max_excess: float = math.inf
    sharpness: float = 1.0


def fit_languages(
    docs: DataFrame, false_rejections: float = 0.01, max_entries: int = 2_000_000
) -> LanguageModels:
    """Train language models on the `text` of every row whose `lang` is not null.

    `false_rejections` is the target false rejection rate for texts in known languages. Rejection is disabled if there
    are too few texts to calibrate it. The models are not pruned. They are broadcast in chunks of at most `max_entries`
    n-grams, with one pass over the texts per chunk.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    texts = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        is_holdout.alias("held_back"),
        F.make_valid_utf8("text").alias("text"),
    )
    counts = checkpoint(
        texts.mapInArrow(
            _count_ngrams, "lang string, held_back boolean, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(~F.col("held_back"), F.col("count"))).alias("trial_count"),
        )
    )
    calibration_models = kneser_ney.estimate_models(
        counts.withColumn("count", F.col("trial_count")).dropna(), max_entries
    )
    calibration = _fit_calibration(
        texts.filter("held_back"), calibration_models, false_rejections
    )
    return LanguageModels(kneser_ney.estimate_models(counts, max_entries), *calibration)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, its `cross_entropy` in nats per character, and `rejected`.

    `score` is the calibrated probability that the prediction is correct, assuming the text is in a known language.
    `rejected` means that even the best model fits too poorly to assume so. Ties resolve to the first language by name.
    If a text is null or has no letters, or if no language was trained, the result is `und` and rejected, with a score
    of 0 and a null cross-entropy.
    """
    fit = F.col("_fit")
    min_entropy = F.array_min(fit["by_language"])
    length = fit["length"]
    best_position = F.array_position(fit["by_language"], min_entropy).cast("int")
    best_lang = F.try_element_at(
        F.lit(list(models.tables)).cast("array<string>"), best_position
    )
    has_language = F.coalesce(
        F.col("text").rlike(r"\p{L}") & best_lang.isNotNull(), F.lit(False)
    )
    exceeds_threshold = F.coalesce(
        _excess_cross_entropy(min_entropy, length, best_lang, models.typical)
        > models.max_excess,
        F.lit(False),
    )
    prediction_cols = {
        "lang_pred": F.when(has_language, best_lang).otherwise(UNDETERMINED),
        "score": F.when(
            has_language,
            F.exp(-_negative_log_probability(fit, min_entropy, models.sharpness)),
        ).otherwise(0.0),
        "cross_entropy": F.when(has_language, min_entropy),
        "rejected": ~has_language | exceeds_threshold,
    }
    return (
        _with_cross_entropies(docs, models.tables)
        .withColumns(prediction_cols)
        .drop("_fit")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
        )
        for group_key in group_keys.to_pylist():
            group_mask = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group_key.items())
            )
            texts = batch["text"].filter(group_mask)
            blocks = (
                kneser_ney.character_ngrams(texts[block])[0]
                for block in text_blocks(texts)
            )
            ngrams, counts = map(
                np.concatenate,
                zip(*(np.unique(ngrams, return_counts=True) for ngrams in blocks)),
            )
            unique_indices, inverse = factorize(ngrams)
            totals = {
                "gram": ngrams[unique_indices].view(np.int64),
                "count": np.bincount(inverse, counts).astype(np.int64),
            }
            yield pa.record_batch(
                {
                    name: pa.repeat(value, len(unique_indices))
                    for name, value in group_key.items()
                }
                | totals
            )


def _with_cross_entropies(docs: DataFrame, models: kneser_ney.Models) -> DataFrame:
    """Add the struct `_fit` with a text's `length` in symbols and its cross-entropy `by_language`."""
    previous_cols = []
    for chunk in models.parts():
        docs = _add_partial_cross_entropies(
            checkpoint(docs) if previous_cols else docs,
            [chunk.get(lang) for lang in models],
            previous_cols,
        )
        previous_cols = [F.col("_fit.by_language")]
    return docs


def _add_partial_cross_entropies(
    docs: DataFrame, chunk: list[kneser_ney.Tables | None], previous_cols: list[Column]
) -> DataFrame:
    """Score the texts against one model chunk and add the result to the cross-entropies in `previous_cols`, if any."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(chunk)

    def score_block(
        texts: pa.Array, previous_entropies: pa.ListArray | None = None
    ) -> Columns:
        ngrams, offsets = kneser_ney.character_ngrams(texts)
        unique_indices, inverse = factorize(ngrams)
        lengths = np.diff(offsets)
        entropies = np.zeros((len(texts), len(broadcast_tables.value)))
        if previous_entropies is not None:
            entropies += (
                previous_entropies.flatten().to_numpy().reshape(entropies.shape)
            )
        for lang_index, tables in enumerate(broadcast_tables.value):
            if tables is not None:
                log_likelihoods = row_sums(
                    kneser_ney.log_probabilities(tables, ngrams[unique_indices]).take(
                        inverse
                    ),
                    offsets,
                )
                entropies[:, lang_index] -= log_likelihoods / np.maximum(lengths, 1)
        by_language = to_list_array(
            entropies.ravel(), np.arange(len(texts) + 1) * len(broadcast_tables.value)
        )
        return {
            "_fit": pa.StructArray.from_arrays(
                [lengths, by_language], ["length", "by_language"]
            )
        }

    schema = "_fit struct<length: bigint, by_language: array<double>>"
    return annotate_in_blocks(
        docs,
        score_block,
        schema,
        _BLOCK_BYTES,
        inputs=[F.make_valid_utf8("text"), *previous_cols],
    )


def _fit_calibration(
    holdout: DataFrame, models: kneser_ney.Models, false_rejections: float
) -> tuple:
    """Estimate `typical`, `max_excess` and `sharpness` on the holdout set, using defaults where it is too small."""
    fit = F.col("_fit")
    lang_position = F.array_position(
        F.lit(list(models)).cast("array<string>"), F.col("lang")
    )
    scored_texts = checkpoint(
        _with_cross_entropies(holdout.filter(lang_position > 0), models)
        .filter(fit["length"] > 0)
        .select(
            "lang",
            fit,
            F.element_at(fit["by_language"], lang_position.cast("int")).alias("own"),
        )
    )
    losses = F.array(
        *(
            F.sum(_negative_log_probability(fit, F.col("own"), sharpness))
            for sharpness in _SHARPNESS_GRID
        )
    )
    summaries = (
        scored_texts.groupBy("lang").agg(F.avg("own"), F.count("*"), losses).collect()
    )
    if not summaries:
        return ({},)
    languages, means, sizes, losses = zip(*summaries)
    mean_entropies = dict(zip(languages, means))
    sharpness = _SHARPNESS_GRID[np.sum(losses, axis=0).argmin()]
    if sum(sizes) * false_rejections < 1:
        return mean_entropies, math.inf, sharpness

    excess_bin = F.ceil(
        10
        * _excess_cross_entropy(
            F.col("own"), fit["length"], F.col("lang"), mean_entropies
        )
    )
    bins, counts = np.array(
        sorted(scored_texts.groupBy(excess_bin).count().collect())
    ).T
    return (
        mean_entropies,
        float(
            bins[np.searchsorted(counts.cumsum(), (1 - false_rejections) * sum(sizes))]
            / 10
        ),
        sharpness,
    )


def _excess_cross_entropy(
    cross_entropy: Column,
    length: Column,
    language: Column,
    mean_entropies: dict[str, float],
) -> Column:
    """Return the cross-entropy in excess of the language's mean, normalised to be comparable across text lengths."""
    means = F.create_map(
        *(F.lit(x) for item in mean_entropies.items() for x in item)
    ).cast("map<string, double>")
    return (cross_entropy - means[language]) / F.sqrt(
        1 / F.greatest(length, F.lit(1)) + 1 / _SATURATION_LENGTH
    )


def _negative_log_probability(
    fit: Column, cross_entropy: Column, sharpness: float
) -> Column:
    """Return the negative log probability of the language with this cross-entropy. Logits scale with sqrt(length)."""
    scale = sharpness * F.sqrt(fit["length"])
    min_entropy = F.array_min(fit["by_language"])
    sum_exp = F.aggregate(
        fit["by_language"],
        F.lit(0.0),
        lambda acc, x: acc + F.exp(scale * (min_entropy - x)),
    )
    return scale * (cross_entropy - min_entropy) + F.log(sum_exp)
