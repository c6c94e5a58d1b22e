"""Plans that run each streaming job until it has processed all available input files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.jobs.embed import embed_pending, read_stored_vectors
from skytally.jobs.index import VectorIndex
from skytally.operators.flatten import flatten
from skytally.plans.similarity import OFFLINE_ENCODER
from skytally.schemas import EMBEDDINGS, LOCATIONS, READINGS, WAREHOUSE
from skytally.sources.encoders import Encoder
from skytally.sources.store import Store, create_empty_store
from skytally.streaming import alerts, loading, summaries
from skytally.streaming.feed import FileStreamSource


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw responses into the store and return all stored readings."""
    source = Store(spark, data_dir)
    store = source.working_copy()
    loading.start_ingest(FileStreamSource(source), store).awaitTermination()
    return flatten(store.read(READINGS), store.read(LOCATIONS))


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings, including late arrivals, into the warehouse and return the updated table."""
    source = Store(spark, data_dir)
    output = source.working_copy()
    loading.start_sync(FileStreamSource(source), output).awaitTermination()
    return output.read(WAREHOUSE)


def stream_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder = OFFLINE_ENCODER
) -> DataFrame:
    """Describe and embed readings as they arrive and return the new embeddings."""
    source = Store(spark, data_dir)
    store = source.working_copy()
    loading.start_embedding(FileStreamSource(source), store, encoder).awaitTermination()
    return store.read(EMBEDDINGS, (F.col("load") > 0) & F.col("has_vector"))


def embed_and_index(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2026, 1, 7, tzinfo=UTC),
    encoder: Encoder = OFFLINE_ENCODER,
) -> DataFrame:
    """Index the readings before `cut`, append the rest through the embedding stream, and return the index entries."""
    source = Store(spark, data_dir)
    store = create_empty_store(spark)
    embed_pending(
        store, source.read(READINGS, F.col("reading_time") < instant(cut)), encoder
    )
    index = VectorIndex.build(store, read_stored_vectors(store), by_text=True)
    loading.start_embedding(FileStreamSource(source), store, encoder).awaitTermination()
    return index.entries().select(
        "id", "weather_description", "list_id", F.col("appended").alias("is_new")
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's latest reading and reading count with a streaming query."""
    source = Store(spark, data_dir)
    output = create_empty_store(spark)
    summaries.start_latest_conditions(
        FileStreamSource(source), output
    ).awaitTermination()
    return summaries.current_conditions(output, source.read(LOCATIONS))


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reading counts and mean temperature and humidity with a streaming query."""
    source = Store(spark, data_dir)
    output = create_empty_store(spark)
    summaries.start_daily_stats(FileStreamSource(source), output).awaitTermination()
    return summaries.daily_stats(output, source.read(LOCATIONS))


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per arrival hour with a streaming query."""
    output = create_empty_store(spark)
    summaries.start_validation_counts(
        FileStreamSource(Store(spark, data_dir)), output
    ).awaitTermination()
    return summaries.read_validation_counts(output)


def stream_temp_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for temperature changes of five degrees or more, updated or retracted as late data arrives."""
    source = Store(spark, data_dir)
    output = create_empty_store(spark)
    alerts.start_temperature_alerts(FileStreamSource(source), output).awaitTermination()
    return alerts.temperature_alerts(output, source.read(LOCATIONS))


def stream_coverage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's readings into periods of continuous reporting with a streaming query."""
    source = Store(spark, data_dir)
    output = create_empty_store(spark)
    alerts.start_sessions(FileStreamSource(source), output).awaitTermination()
    return alerts.sessions(output, source.read(LOCATIONS))
