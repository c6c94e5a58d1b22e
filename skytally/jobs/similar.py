"""Similarity search over a store's weather readings."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.jobs.embed import read_stored_vectors
from skytally.jobs.index import VectorIndex
from skytally.operators.search import (
    DEFAULT_TOP_K,
    get_location_anchor,
    build_neighbour_graph,
    search_phrases,
    find_similar_readings,
)
from skytally.schemas import EMBEDDINGS, LOCATIONS, READINGS, TableSpec
from skytally.sources.encoders import Encoder
from skytally.sources.store import Store

NEIGHBOURS = TableSpec(
    "reading_neighbours",
    {"id": "bigint", "position": "int", "neighbor_id": "bigint", "distance": "double"},
)


def find_similar(
    store: Store,
    location_name: str,
    limit: int = DEFAULT_TOP_K,
    probes: int | None = None,
) -> DataFrame:
    """Return the readings most similar to the location's latest embedded reading, or no rows if it has none.

    The search is exact by default. If `probes` is set, only that many lists of the store's index are scanned.
    """
    vectors = read_stored_vectors(store)
    readings = store.read(READINGS)
    locations = store.read(LOCATIONS)
    anchor = get_location_anchor(vectors, readings, locations, location_name)
    candidates = (
        VectorIndex.open(store).near(anchor.embedding, probes)
        if anchor and probes
        else vectors
    )
    return find_similar_readings(anchor, candidates, readings, locations, limit)


def find_by_phrases(
    store: Store,
    phrases: Sequence[str],
    encoder: Encoder | None = None,
    limit: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the readings whose descriptions are semantically closest to each phrase, ordered by phrase and rank."""
    phrases_df = store.spark.createDataFrame(
        pa.table({"phrase": pa.array(sorted(set(phrases)), pa.string())})
    )
    matches = search_phrases(
        phrases_df, *map(store.read, (EMBEDDINGS, READINGS, LOCATIONS)), encoder, limit
    )
    return matches.orderBy("phrase", "position")


def write_nearest_neighbours(store: Store, limit: int = DEFAULT_TOP_K) -> int:
    """Precompute each embedded reading's nearest neighbours and write them to `reading_neighbours`."""
    return store.table(NEIGHBOURS).replace(
        build_neighbour_graph(read_stored_vectors(store), limit)
    )
