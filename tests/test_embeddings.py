"""Tests for generating weather descriptions from readings and embedding them."""

import itertools
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skytally.jobs import embed
from skytally.jobs.index import VectorIndex
from skytally.jobs.similar import find_similar
from skytally.operators import embeddings
from skytally.schemas import EMBEDDINGS, LOCATIONS, READINGS
from skytally.sources.encoders import (
    HashingEncoder,
    ModelMismatchError,
    SentenceTransformerEncoder,
)
from tests.helpers import (
    time_at,
    collect_by_key,
    make_df,
    make_locations,
    get_executed_plan,
    make_readings,
    collect_rows,
    stop_at_publishing,
    values,
)

ENCODER = HashingEncoder()
ZEROS = [0.0] * 384


def encode_normalized(texts):
    vectors = ENCODER.load()(texts)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_description_bucket_lower_bounds_are_inclusive(spark):
    cases = {
        (35, 80, 40): "very hot weather, very humid, with strong winds",
        (28, 60, 20): "hot weather, humid, with moderate winds",
        (27.9, 40, 5): "mild weather, moderate humidity, with light winds",
        (10, 39, 4.9): "cool weather, dry, with calm winds",
        (-999, 150, -1): "cold weather, very humid, with calm winds",
        (20, None, 5): None,
    }
    readings = make_readings(
        spark, {1: [(hour, *measurements) for hour, measurements in enumerate(cases)]}
    )
    assert values(embeddings.with_description(readings), "weather_description") == list(
        cases.values()
    )


def test_all_descriptions_and_edge_case_texts_have_distinct_embeddings(spark):
    measurement_grid = itertools.product(
        (0, 10, 20, 28, 35), (0, 40, 60, 80), (0, 5, 20, 40)
    )
    readings = make_readings(
        spark,
        {
            1: [
                (hour, *measurements)
                for hour, measurements in enumerate(measurement_grid)
            ]
        },
    )
    descriptions = set(
        values(embeddings.with_description(readings), "weather_description")
    )
    vectors = encode_normalized(
        [*descriptions, "", " ", "🌦", "Hot", "hot", "hot " * 5 + "end"]
    )
    assert len(descriptions) == 80
    assert np.max(vectors @ vectors.T - np.eye(len(vectors))) < 0.99


def test_backfill_embeds_each_pending_reading_once(spark, store):
    readings = make_readings(
        spark,
        {
            1: [
                (0, 31, 71, 9),
                (1, 31, 71, 9),
                (2, 0, 0, 0),
                (3, 5, None, 5),
                (4, 0, 0, 0),
            ]
        },
    )
    existing_records = (
        dict(zip(EMBEDDINGS.columns, row))
        for row in [(2, "stale", None), (3, None, ZEROS), (4, "kept", None)]
    )
    store.table(EMBEDDINGS).append(make_df(spark, EMBEDDINGS, existing_records))
    with stop_at_publishing(EMBEDDINGS.name):
        embed.embed_pending(store, readings, ENCODER)
    assert [embed.embed_pending(store, readings, ENCODER) for _ in range(2)] == [3, 0]

    hot_text = "hot weather, humid, with light winds"
    cold_text = "cold weather, dry, with calm winds"
    hot_vector, cold_vector = map(
        pytest.approx, encode_normalized([hot_text, cold_text]).tolist()
    )
    expected = {
        1: (hot_text, hot_vector),
        2: (hot_text, hot_vector),
        3: (None, ZEROS),
        4: ("kept", None),
        5: (cold_text, cold_vector),
    }
    assert (
        collect_by_key(store.read(EMBEDDINGS), "id", "weather_description", "embedding")
        == expected
    )
    assert store.table(EMBEDDINGS).compact() == 5
    assert (
        collect_by_key(store.read(EMBEDDINGS), "id", "weather_description", "embedding")
        == expected
    )


def test_dimension_or_model_mismatch_raises_without_writing(spark, store):
    make_df(spark, EMBEDDINGS, [dict(id=9, embedding=ZEROS)]).write.parquet(
        f"{store.root}/{EMBEDDINGS.name}.parquet"
    )
    readings = make_readings(spark, {1: [(0, 31, 71, 9), (1, 0, 0, 0)]})
    with pytest.raises(ModelMismatchError, match="dimension 384, not 64"):
        embed.embed_pending(store, readings, HashingEncoder(64), dimension=64)
    assert store.table(EMBEDDINGS).version() is None

    embed.embed_pending(store, readings.limit(1), ENCODER)
    with pytest.raises(ModelMismatchError, match="model hashing, not other"):
        embed.embed_pending(
            store,
            readings,
            SimpleNamespace(name="other", dimension=384, load=ENCODER.load),
        )
    assert store.table(EMBEDDINGS).loads() == [1]


def test_index_syncs_with_table_and_index_from_previous_model_is_rejected(spark, store):
    readings = make_readings(
        spark, {1: [(0, 31, 71, 9), (1, 0, 0, 0), (2, 31, 71, 30)]}
    )
    store.table(LOCATIONS).append(make_locations(spark, "Aldmoor"))
    store.table(READINGS).append(readings)
    embed.embed_pending(store, readings.limit(2), ENCODER)
    VectorIndex.build(store, embed.read_stored_vectors(store))
    with stop_at_publishing(EMBEDDINGS.name, after=True):
        embed.embed_pending(store, readings, ENCODER)
    assert embed.embed_pending(store, readings, ENCODER) == 0
    assert collect_by_key(VectorIndex.open(store).vectors(), "id", "appended") == {
        1: False,
        2: False,
        3: True,
    }

    with stop_at_publishing(EMBEDDINGS.name, after=True):
        embed.reembed_all(store, HashingEncoder(16), dimension=16)
    with pytest.raises(ModelMismatchError, match="another model"):
        find_similar(store, "Aldmoor", probes=100)
    embed.reembed_all(store, HashingEncoder(32), dimension=32)
    assert (
        collect_rows(find_similar(store, "Aldmoor", probes=100))
        == collect_rows(find_similar(store, "Aldmoor"))
        != []
    )


def test_computes_embedding_coverage_per_location(spark):
    readings = make_readings(
        spark,
        {1: [(0, 1, 1, 1), (1, 1, None, 1), (2, 1, 1, 1), (3,)], 2: [(0, 1, 1, 1)]},
    )
    coverage_df = embeddings.compute_embedding_coverage(
        readings,
        make_locations(spark, "Aldmoor", "Brackwell", "Corrin"),
        spark.range(1, 3),
    )
    assert collect_by_key(
        coverage_df,
        "location_name",
        "embedded",
        "pending",
        "incomplete",
        "latest_embedded_time",
    ) == {
        "Aldmoor": (2, 1, 1, time_at(1)),
        "Brackwell": (0, 1, 0, None),
        "Corrin": (0, 0, 0, None),
    }


def test_accepts_custom_description_function(spark, store):
    def describe_temperature(temperature, humidity, wind):
        return F.concat(temperature, F.lit(" degrees"))

    embed.embed_pending(
        store,
        make_readings(spark, {1: [(0, 31, 71, 9)]}),
        ENCODER,
        describe_temperature,
    )
    assert values(store.read(EMBEDDINGS), "weather_description") == ["31.0 degrees"]


@pytest.mark.parametrize(
    "vector", [[1.0] * 383, ZEROS, [np.nan] * 384], ids=["short", "zero", "nan"]
)
def test_rejects_invalid_vector(spark, store, vector):
    encoder = SimpleNamespace(
        name="faulty", dimension=384, load=lambda: lambda texts: [vector] * len(texts)
    )
    with pytest.raises(Exception, match="384 finite values"):
        embed.embed_pending(store, make_readings(spark, {1: [(0, 1, 1, 1)]}), encoder)
    assert store.read(EMBEDDINGS).isEmpty()


def test_reembedding_validates_dimension_and_writes_new_table_version(spark, store):
    table = store.table(EMBEDDINGS)
    table.append(
        make_df(
            spark,
            EMBEDDINGS,
            [dict(id=1, weather_description="warm"), dict(id=2, embedding=ZEROS)],
        )
    )
    previous_df = table.read()
    with pytest.raises(ValueError, match="vectors of 16 values"):
        embed.reembed_all(store, HashingEncoder(16))
    embed.reembed_all(store, HashingEncoder(16), dimension=16)
    assert collect_by_key(
        table.read().withColumn("size", F.array_size("embedding")), "id", "size"
    ) == {1: 16, 2: None}
    assert collect_by_key(previous_df, "id", "embedding") == {1: None, 2: ZEROS}


def test_skips_broadcast_join_when_distinct_descriptions_exceed_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_BROADCAST_VECTORS", 1)
    descriptions_df = spark.range(6).select(
        "id",
        F.when(F.col("id") > 0, F.hex(F.col("id") % 2)).alias("weather_description"),
    )
    joined_df = embeddings.with_embeddings(descriptions_df, ENCODER)
    assert "Broadcast" not in get_executed_plan(joined_df)
    vectors = collect_by_key(joined_df, "id", "embedding")
    assert vectors[0] is None and vectors[1] == vectors[3] != vectors[2] == vectors[4]


def test_pretrained_model_is_loaded_lazily(monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="install sentence-transformers"):
        SentenceTransformerEncoder().load()
    stub_module = SimpleNamespace(
        SentenceTransformer=lambda name: SimpleNamespace(
            encode=lambda texts: (name, texts)
        )
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    assert SentenceTransformerEncoder().load()(["warm"]) == (
        "all-MiniLM-L6-v2",
        ["warm"],
    )


def test_identical_vectors_are_written_contiguously_for_compression(spark, store):
    readings = make_readings(
        spark, {1: [(hour, hour % 2 * 30, 50, 10) for hour in range(2000)]}
    )
    embed.embed_pending(store, readings, ENCODER)
    files = Path(store.table(EMBEDDINGS).path).rglob("*.parquet")
    descriptions_per_file = [
        pq.ParquetFile(file).read()["weather_description"].to_pylist() for file in files
    ]
    assert sum(map(len, descriptions_per_file)) == 2000 and all(
        texts == sorted(texts) for texts in descriptions_per_file
    )


def test_append_uses_concurrent_writers_to_avoid_sorting_vectors(
    spark, store, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def record_writer_limit(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    assert (
        store.table(EMBEDDINGS).append(
            make_df(spark, EMBEDDINGS, [dict(id=1, embedding=ZEROS), dict(id=2)])
        )
        == 2
    )
    assert min(writer_limits) > 2 and spark.conf.get(conf_key) == "0"
