"""Generate text descriptions of readings and encode them as embeddings."""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.vectors import from_matrix, require_dimension, normalize_rows
from skytally.functions.wording import Describer, banded_sentence
from skytally.operators.frames import (
    add_missing_columns,
    broadcast_if_small,
    salted_join,
    compute_num_partitions,
)
from skytally.schemas import EMBEDDING_COLUMNS, EMBEDDING_DIMENSION, MEASURES
from skytally.sources.encoders import Encoder
from skytally.sources.files import checkpoint

# About 30 MB of vectors.
_BROADCAST_VECTORS = 20_000
_VECTORS_PER_TASK = 1_000_000


def is_complete() -> Column:
    return reduce(operator.and_, map(F.isnotnull, MEASURES))


def with_description(
    readings: DataFrame, describer: Describer = banded_sentence
) -> DataFrame:
    return readings.withColumn("weather_description", describer(*map(F.col, MEASURES)))


def pending(readings: DataFrame, embedded_ids: DataFrame) -> DataFrame:
    """Return the readings that have all three measures but no embedding yet."""
    return readings.filter(is_complete()).join(embedded_ids, "id", "left_anti")


def encode_text(
    text: Column | str, encoder: Encoder, dimension: int = EMBEDDING_DIMENSION
) -> Column:
    """Encode non-null texts in batches as L2-normalised embeddings. The model is loaded once per task."""
    if encoder.dimension != dimension:
        raise ValueError(
            f"the encoder makes vectors of {encoder.dimension} values, the table holds {dimension}"
        )

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder.load()
        for texts in batches:
            vectors = normalize_rows(
                np.asarray(model(texts.to_pylist()), dtype=np.float64)
            )
            if (
                vectors.shape != (len(texts), dimension)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"the encoder must give every text {dimension} finite values that are not all zero"
                )
            yield from_matrix(vectors.astype(np.float32))

    return encode(text)


def embed_distinct_descriptions(
    df: DataFrame, encoder: Encoder, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Compute one `embedding` per distinct `weather_description`, along with its row count in `rows`."""
    texts = (
        df.dropna(subset="weather_description")
        .groupBy("weather_description")
        .agg(F.count("*").alias("rows"))
    )
    return texts.withColumn(
        "embedding", encode_text("weather_description", encoder, dimension)
    )


def with_embeddings(
    texts: DataFrame, encoder: Encoder, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Add `embedding` to materialised `(id, weather_description)` rows. A null description gets a null embedding.

    An embedding makes a row about 100x wider, so rows are repartitioned before it is added. Range partitioning by id
    enables file skipping on read, and sorting each partition by description lets repeated embeddings compress well.
    """
    encoded = checkpoint(embed_distinct_descriptions(texts, encoder, dimension))
    num_distinct, num_rows = encoded.agg(
        F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))
    ).first()
    num_partitions = compute_num_partitions(
        texts.sparkSession, num_rows, _VECTORS_PER_TASK
    )
    lookup = encoded.drop("rows")
    if num_distinct > _BROADCAST_VECTORS:
        return salted_join(
            texts,
            lookup.hint("merge"),
            "weather_description",
            "id",
            "left",
            num_partitions,
        )
    sorted_texts = texts.repartitionByRange(num_partitions, "id").sortWithinPartitions(
        "weather_description", "id"
    )
    # This always-true filter depends on row order, which stops the optimiser from removing the sort below the join.
    order_preserved = sorted_texts.filter(F.monotonically_increasing_id() >= 0)
    return order_preserved.join(F.broadcast(lookup), "weather_description", "left")


def attach(
    readings: DataFrame, embeddings: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Update description and embedding by reading id, adding the columns if missing. Unmatched rows are unchanged."""
    payload = F.struct(
        "weather_description",
        require_dimension(F.col("embedding"), dimension).alias("embedding"),
    )
    target = add_missing_columns(readings, EMBEDDING_COLUMNS)
    changes = {
        name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col("new")[name])
        for name in EMBEDDING_COLUMNS
    }
    updates = broadcast_if_small(
        embeddings.select("id", payload.alias("new")), _BROADCAST_VECTORS
    )
    return target.join(updates, "id", "left").withColumns(changes).drop("new")


def compute_embedding_coverage(
    readings: DataFrame, locations: DataFrame, embedded_ids: DataFrame
) -> DataFrame:
    """Count the readings per location that are embedded, pending, or missing a measure required for embedding."""
    is_embedded = F.col("found").isNotNull()
    counts = (
        readings.join(
            embedded_ids.select("id", F.lit(True).alias("found")), "id", "left"
        )
        .groupBy("location_id")
        .agg(
            F.count_if(is_embedded).alias("embedded"),
            F.count_if(~is_embedded & is_complete()).alias("pending"),
            F.count_if(~is_embedded & ~is_complete()).alias("incomplete"),
            F.max(F.when(is_embedded, F.col("reading_time"))).alias(
                "latest_embedded_time"
            ),
        )
    )
    location_names = locations.select(
        F.col("id").alias("location_id"), F.col("name").alias("location_name")
    )
    coverage = location_names.join(counts, "location_id", "left").drop("location_id")
    return coverage.fillna(0, ["embedded", "pending", "incomplete"])
