"""Loader for the readings and locations tables, the inputs to most plans."""

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import LOCATIONS, READINGS
from skytally.sources.store import Store


def load_readings_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, data_dir)
    return store.read(READINGS), store.read(LOCATIONS)
