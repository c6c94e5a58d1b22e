"""Learn embeddings for weather terms from the measures of the readings they describe, without a pretrained model.

A reading has four *aspects*: temperature, humidity, wind and time of day. Each is encoded as a 2D unit vector, so the
cosine similarity of two readings decreases as any aspect diverges. A *term* (a unigram or bigram) is informative for
an aspect if the readings it describes have low dispersion in that aspect. A phrase embedding uses the most informative
term for each aspect, or zeros if there is none. So "frosty" is close to "freezing" even if they never co-occur.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import fraction_of_day
from skytally.operators.frames import broadcast_if_small
from skytally.sources.files import checkpoint

# Time of day is down-weighted because it spans a full circle, while the measures span only a half circle.
ASPECT_WEIGHTS = (1.0, 1.0, 1.0, 0.1)
# A term is informative if its readings' dispersion around their mean direction, relative to all readings, is below this.
_MAX_SCATTER = 0.5
_MAX_BROADCAST_TERMS = 200_000


def compute_aspect_angles() -> Column:
    """Encode each aspect as an angle, from the measures, `reading_time` and `longitude`. Null measures stay null."""

    def to_angle(scaled: Column) -> Column:
        return F.when(
            scaled.isNotNull(),
            math.pi
            * F.greatest(F.lit(0.0), F.least(scaled.cast("double"), F.lit(1.0))),
        )

    solar_hour = F.round(
        24 * fraction_of_day("reading_time") + F.col("longitude").cast("double") / 15
    )
    return F.array(
        to_angle((F.round("temperature_c") + 30) / 80),
        to_angle(F.round(F.col("humidity_percent") / 5) / 20),
        to_angle(F.round(2 * F.sqrt(F.abs("wind_speed_kmh"))) / 22),
        F.pmod(solar_hour, F.lit(24)) * math.tau / 24,
    )


def build_reading_vector() -> Column:
    """Combine a reading's aspects into one vector. Aspects are quantised to bound the number of distinct vectors."""
    aspect_vectors = F.transform(
        compute_aspect_angles(), lambda angle: F.array(F.cos(angle), F.sin(angle))
    )
    return F.transform(
        F.flatten(aspect_vectors),
        lambda value: F.coalesce(value, F.lit(0.0)).cast("float"),
    )


def learn_term_vectors(readings: DataFrame) -> DataFrame:
    """Learn a unit vector and `clarity` score per informative `(term, aspect)` pair from the readings' `wording`."""
    terms = F.array_append(_extract_terms(F.col("wording")), "")
    occurrences = readings.select(
        F.explode(terms).alias("term"), compute_aspect_angles().alias("all")
    )
    means = checkpoint(
        occurrences.select("term", F.posexplode("all").alias("aspect", "angle"))
        .dropna()
        .groupBy("term", "aspect")
        .agg(
            F.avg(F.cos("angle")).alias("x"),
            F.avg(F.sin("angle")).alias("y"),
            F.count("*").alias("uses"),
        )
    )
    # The empty term is appended to every wording, so its four rows hold the global means.
    baseline = means.filter(F.col("term") == "").select(
        "aspect", F.col("x").alias("all_x"), F.col("y").alias("all_y")
    )
    norm = F.hypot("x", "y")
    x = F.try_divide("x", norm)
    y = F.try_divide("y", norm)
    dispersion_ratio = F.try_divide(
        1 - norm, F.round(1 - x * F.col("all_x") - y * F.col("all_y"), 9)
    )
    # Rare terms can have low dispersion by chance, so smooth with two pseudo-observations at the global dispersion.
    clarity = F.round((1 - dispersion_ratio) * F.col("uses") / (F.col("uses") + 2), 6)
    term_vectors = means.join(F.broadcast(baseline), "aspect").select(
        "term", "aspect", x, y, clarity
    )
    return term_vectors.toDF("term", "aspect", "x", "y", "clarity").filter(
        F.col("clarity") > 1 - _MAX_SCATTER
    )


def embed_phrases(phrases: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Compute an `embedding` for each distinct phrase in `key`. Phrases with no in-vocabulary term are dropped."""
    terms = (
        phrases.select("key")
        .distinct()
        .withColumn("term", F.explode(_extract_terms(F.col("key"))))
    )
    matched_terms = terms.join(
        broadcast_if_small(term_vectors, _MAX_BROADCAST_TERMS), "term"
    )
    elements = []
    for aspect, weight in enumerate(ASPECT_WEIGHTS):
        best = F.max(
            F.when(F.col("aspect") == aspect, F.struct("clarity", "term", "x", "y"))
        )
        elements += [
            F.coalesce(weight * best["clarity"] ** 2 * best[axis], F.lit(0.0)).cast(
                "float"
            )
            for axis in "xy"
        ]
    return matched_terms.groupBy("key").agg(F.array(*elements).alias("embedding"))


def _extract_terms(text: Column) -> Column:
    normalised = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    unigrams = F.regexp_extract_all(normalised, F.lit(r"(\p{L}+)"))
    return F.array_union(
        unigrams,
        F.regexp_extract_all(normalised, F.lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}++))")),
    )
