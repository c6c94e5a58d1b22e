"""Plans for reading descriptions, embeddings and similarity search. The offline encoder is used by default."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.functions.vectors import is_nonzero_vector
from skytally.functions.wording import Describer, banded_sentence
from skytally.jobs import embed
from skytally.jobs.embed import read_stored_vectors
from skytally.jobs.index import VectorIndex
from skytally.jobs.similar import (
    NEIGHBOURS,
    find_by_phrases,
    find_similar,
    write_nearest_neighbours,
)
from skytally.operators import embeddings, search
from skytally.plans.dashboard import DEFAULT_LOCATION
from skytally.schemas import (
    EMBEDDINGS,
    EMBEDDING_DIMENSION,
    LOCATIONS,
    MEASURES,
    READINGS,
    SEARCH_PHRASES,
)
from skytally.sources.encoders import Encoder, HashingEncoder
from skytally.sources.files import checkpoint
from skytally.sources.store import Store, create_empty_store

OFFLINE_ENCODER = HashingEncoder()
EXAMPLE_PHRASES = (
    "very hot and dry with strong winds",
    "cold, very humid weather with calm winds",
    "mild weather with light winds",
    "sweltering with muggy air",
    "a frosty gale at daybreak",
)


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-sentence description of each reading's three measures."""
    return embeddings.with_description(Store(spark, data_dir).read(READINGS)).select(
        "id", "weather_description"
    )


def pending_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete readings that have no embedding yet."""
    store = Store(spark, data_dir)
    return embeddings.pending(
        store.read(READINGS), embed.read_embedded_ids(store)
    ).select("id", *MEASURES)


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per location that are embedded, pending or too incomplete to embed."""
    store = Store(spark, data_dir)
    return embeddings.compute_embedding_coverage(
        store.read(READINGS), store.read(LOCATIONS), embed.read_embedded_ids(store)
    )


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings to their descriptions and embeddings without rewriting the readings table."""
    store = Store(spark, data_dir)
    return embeddings.attach(store.read(READINGS), store.read(EMBEDDINGS))


def backfill_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = OFFLINE_ENCODER,
    describer: Describer = banded_sentence,
) -> DataFrame:
    """Describe and embed all pending readings and return the updated embeddings table."""
    store = Store(spark, data_dir).working_copy()
    embed.embed_pending(store, store.read(READINGS), encoder, describer)
    embeddings_df = store.table(EMBEDDINGS).read_marking_appended("is_new")
    return embeddings_df.withColumn(
        "is_new", F.col("is_new") & F.col("embedding").isNotNull()
    )


def embed_descriptions(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = OFFLINE_ENCODER,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Re-embed all stored descriptions, as required after a model change."""
    store = Store(spark, data_dir).working_copy()
    embed.reembed_all(store, encoder, dimension)
    return store.read(EMBEDDINGS)


def search_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's anchor: its latest embedded reading, used as the similarity search query."""
    store = Store(spark, data_dir)
    anchors = search.find_anchors(
        search.with_vector_key(read_stored_vectors(store)), store.read(READINGS)
    )
    anchors_with_location = search.with_anchor_location(anchors, store.read(LOCATIONS))
    return anchors_with_location.select("anchor_location", "anchor_id", "anchor_time")


def cosine_topk(
    spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_TOP_K
) -> DataFrame:
    """Return the nearest readings by cosine distance, using the nonzero vector with the highest id as the query."""
    vectors = read_stored_vectors(Store(spark, data_dir))
    query_id = (
        vectors.filter(is_nonzero_vector("embedding")).agg(F.max("id")).first()[0]
    )
    return search.nearest_to(
        vectors.filter(F.col("id") == query_id).first(), vectors, limit
    )


def similar_readings(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_LOCATION,
    limit: int = search.DEFAULT_TOP_K,
) -> DataFrame:
    """Find the readings most similar to the given location's latest embedded reading."""
    return find_similar(Store(spark, data_dir), name, limit)


def similar_readings_all_locations(
    spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_TOP_K
) -> DataFrame:
    """Run an exact nearest-neighbour search for every location's latest embedded reading."""
    store = Store(spark, data_dir)
    readings = store.read(READINGS)
    locations = store.read(LOCATIONS)
    matches = search.find_similar_per_location(
        read_stored_vectors(store), readings, limit
    )
    return search.with_reading_details(
        search.with_anchor_location(matches, locations), readings, locations
    ).select(
        "anchor_location",
        "position",
        "anchor_id",
        "id",
        "location_name",
        "reading_time",
        "distance",
    )


def embed_and_search(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = OFFLINE_ENCODER,
    describer: Describer = banded_sentence,
) -> DataFrame:
    """Run the pipeline end to end: describe and embed the readings, then find similar ones for every location."""
    store = Store(spark, data_dir).working_copy()
    embed.describe_all(store, encoder, describer)
    matches = search.find_similar_by_description(
        store.read(embed.DESCRIPTIONS), store.read(embed.SENTENCE_VECTORS)
    )
    return search.with_anchor_location(matches, store.read(LOCATIONS)).select(
        "anchor_location",
        "position",
        "anchor_id",
        "anchor_description",
        "id",
        "weather_description",
        "distance",
    )


def semantic_text_search(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = EXAMPLE_PHRASES,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the five readings whose descriptions best match each phrase semantically, with location and measures."""
    return find_by_phrases(Store(spark, data_dir), phrases, encoder)


def search_log_matches(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Run a semantic search for every phrase in the search log. Phrases with no weather terms return no matches."""
    store = Store(spark, data_dir)
    return search.search_phrases(
        *map(store.read, (SEARCH_PHRASES, EMBEDDINGS, READINGS, LOCATIONS)), encoder
    )


def ivf_build(spark: SparkSession, data_dir: str, lists: int = 100) -> DataFrame:
    """Build a cosine IVF index over the stored vectors and return each vector's list, centroid and distance."""
    index = VectorIndex.build(
        create_empty_store(spark), read_stored_vectors(Store(spark, data_dir)), lists
    )
    return index.with_centroids().select("id", "list_id", "centroid", "distance")


def ivf_append(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2026, 1, 5, tzinfo=UTC)
) -> DataFrame:
    """Train an IVF index on the readings before `cut`, then append the rest without retraining."""
    source = Store(spark, data_dir)
    output = create_empty_store(spark)
    vectors = read_stored_vectors(source)
    training_df = source.read(READINGS, F.col("reading_time") < instant(cut))
    VectorIndex.build(output, vectors.join(training_df, "id", "left_semi"))
    index = VectorIndex.open(output)
    index.append(vectors)
    return index.with_centroids().select(
        "id", "appended", "list_id", "centroid", "distance"
    )


def ivf_search(spark: SparkSession, data_dir: str, probes: int = 10) -> DataFrame:
    """Run an approximate nearest-neighbour search per location, scanning only its `probes` nearest IVF lists."""
    store = Store(spark, data_dir)
    index, anchors, queries = _build_index_with_anchors(store)
    matches = search.with_anchor_location(
        index.search(anchors, queries, probes), store.read(LOCATIONS)
    )
    return matches.select("anchor_location", "position", "anchor_id", "id", "distance")


def ivf_recall(
    spark: SparkSession, data_dir: str, probe_counts: Sequence[int] = (1, 2, 5, 10, 100)
) -> DataFrame:
    """Measure recall and search cost at each probe count, to help tune the number of probes."""
    index, _, queries = _build_index_with_anchors(Store(spark, data_dir))
    return index.recall(queries, probe_counts)


def approx_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table linking each embedded reading to its five approximate nearest neighbours."""
    store = Store(spark, data_dir).working_copy()
    write_nearest_neighbours(store)
    return store.read(NEIGHBOURS)


def _build_index_with_anchors(store: Store) -> tuple[VectorIndex, DataFrame, DataFrame]:
    vectors = read_stored_vectors(store)
    index = VectorIndex.build(create_empty_store(store.spark), vectors)
    anchors = checkpoint(search.find_anchors(index.entries(), store.read(READINGS)))
    return index, anchors, search.build_anchor_queries(anchors, vectors)
