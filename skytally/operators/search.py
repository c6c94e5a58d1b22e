"""Similarity search over weather readings.

`embeddings` arguments hold `(id, weather_description, embedding)` rows with a non-null vector.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skytally.functions.vectors import (
    cosine_distance_to,
    fingerprint,
    is_nonzero_vector,
)
from skytally.functions.wording import Describer, banded_sentence
from skytally.operators import meanings, neighbours
from skytally.operators.embeddings import encode_text
from skytally.operators.flatten import with_location
from skytally.operators.frames import prepare_skew_join_lookup
from skytally.operators.keys import filter_by_ids
from skytally.schemas import MEASURES
from skytally.sources.encoders import Encoder
from skytally.sources.files import checkpoint

DEFAULT_TOP_K = 5


def with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Add the embedding's fingerprint as `key`, so that identical vectors share a key."""
    return embeddings.withColumn("key", fingerprint("embedding"))


def get_nonzero_keyed_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop all-zero vectors and apply `with_vector_key`."""
    return with_vector_key(embeddings.filter(is_nonzero_vector("embedding")))


def find_anchors(vectors: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each location's latest reading in the `(id, key)` rows as `(location_id, anchor_time, anchor_id, key)`."""
    return select_latest_anchors(readings.join(vectors.select("id", "key"), "id"))


def select_latest_anchors(keyed_readings: DataFrame) -> DataFrame:
    """Like `find_anchors`, for readings that already have a `key` column."""
    latest = keyed_readings.groupBy("location_id").agg(
        F.max(F.struct("reading_time", "id", "key")).alias("latest")
    )
    return latest.select("location_id", "latest.*").toDF(
        "location_id", "anchor_time", "anchor_id", "key"
    )


def build_anchor_queries(anchors: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return `(key, embedding, anchors)`: each distinct anchor vector and the number of anchors that share it."""
    keys = anchors.groupBy("key").agg(
        F.min("anchor_id").alias("id"), F.count("*").alias("anchors")
    )
    return checkpoint(
        keys.join(filter_by_ids(vectors.select("id", "embedding"), keys), "id").drop(
            "id"
        )
    )


def get_location_anchor(
    embeddings: DataFrame, readings: DataFrame, locations: DataFrame, name: str
) -> Row | None:
    """Return the embedding row of the named location's latest embedded reading, if any."""
    location_readings = readings.filter(
        F.col("location_id")
        == locations.filter(F.col("name") == name).select("id").scalar()
    )
    anchor_id = (
        location_readings.join(embeddings.select("id"), "id")
        .agg(F.max_by("id", "reading_time"))
        .first()[0]
    )
    return embeddings.filter(F.col("id") == anchor_id).first()


def nearest_to(
    anchor: Row | None, embeddings: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `limit` other rows nearest to `anchor`, or no rows if it is None. Uses one scan with per-task top-k."""
    anchor_id = F.lit(anchor.id if anchor else None).cast("bigint")
    distance = (
        cosine_distance_to("embedding", anchor.embedding)
        if anchor
        else F.lit(None).cast("double")
    )
    scored = embeddings.filter(F.col("id") != anchor_id).select(
        distance.alias("distance"), "id", "weather_description"
    )
    top_k = scored.orderBy(F.asc_nulls_last("distance"), "id").limit(limit)
    sorted_matches = F.sort_array(
        F.collect_list(F.struct(F.isnull("distance").alias("unknown"), *top_k.columns))
    )
    return (
        top_k.agg(sorted_matches.alias("best"))
        .select(F.posexplode("best").alias("index", "match"))
        .withColumns({"position": F.col("index") + 1, "anchor_id": anchor_id})
        .select(
            "position",
            "anchor_id",
            "match.id",
            "match.weather_description",
            "match.distance",
        )
    )


def find_similar_readings(
    anchor: Row | None,
    embeddings: DataFrame,
    readings: DataFrame,
    locations: DataFrame,
    limit: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return `nearest_to` with location and time, nearest first. The few matching ids are pushed down to the scan."""
    top_k = nearest_to(anchor, embeddings, limit).toArrow()
    matched_readings = readings.filter(
        F.col("id").isin(top_k["id"].to_pylist())
    ).select("id", "location_id", "reading_time")
    return (
        with_location(
            matched_readings.join(
                F.broadcast(readings.sparkSession.createDataFrame(top_k)), "id"
            ),
            locations,
        )
        .select(
            "position",
            "anchor_id",
            "id",
            "location_name",
            "reading_time",
            "weather_description",
            "distance",
        )
        .orderBy("position")
    )


def find_similar_per_location(
    embeddings: DataFrame, readings: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find the exact `limit` nearest neighbours of each location's latest embedded reading, excluding itself."""
    vectors = with_vector_key(embeddings)
    members = checkpoint(
        neighbours.deduplicate_members(
            vectors.select("id", "key", "embedding"), limit + 1
        )
    )
    return find_exact_neighbours(
        checkpoint(find_anchors(vectors, readings)), members, limit
    )


def find_similar_by_description(
    descriptions: DataFrame, sentence_embeddings: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like `find_similar_per_location`, but look up each description's vector in `sentence_embeddings`."""
    texts = descriptions.withColumnRenamed("weather_description", "key")
    vectors = sentence_embeddings.withColumnRenamed("weather_description", "key")
    members = checkpoint(
        neighbours.deduplicate_members(texts.select("id", "key"), limit + 1).join(
            vectors, "key"
        )
    )
    matches = find_exact_neighbours(
        checkpoint(select_latest_anchors(texts)), members, limit
    )
    member_descriptions = members.select(
        F.explode("ids").alias("id"), F.col("key").alias("weather_description")
    )
    return matches.withColumnRenamed("key", "anchor_description").join(
        member_descriptions, "id"
    )


def find_exact_neighbours(
    anchors: DataFrame, members: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find the exact `limit` nearest other ids per `(anchor_id, key, ...)` row. Both inputs should be materialised."""
    queries = checkpoint(
        members.select("key", "embedding").join(
            anchors.select("key").distinct(), "key", "left_semi"
        )
    )
    return neighbours.rank_neighbours(
        anchors, neighbours.exact_matches(queries, members, limit + 1), limit
    )


def build_neighbour_graph(
    embeddings: DataFrame,
    limit: int = DEFAULT_TOP_K,
    radius_fraction: float = 0.6,
    block_rows: int = neighbours.BLOCK_ROWS,
) -> DataFrame:
    """Build an approximate k-nearest-neighbour graph that links each non-zero vector to `limit` others.

    Each vector probes its nearest inverted lists, then any list that could hold a closer match within
    `radius_fraction` of its radius. A `radius_fraction` of 1 gives the exact graph.
    """
    vectors = get_nonzero_keyed_vectors(embeddings)
    members = checkpoint(
        neighbours.deduplicate_members(
            vectors.select("id", "key", "embedding"), limit + 1
        )
    )
    if member_count := members.count():
        index = neighbours.ListedMembers.learn(members, member_count, block_rows)
        matches = neighbours.search_with_pruning(
            members, index, limit + 1, radius_fraction
        )
    else:
        matches = vectors.select("key", "id", F.lit(0.0).alias("distance"))
    edges = neighbours.rank_neighbours(
        vectors.select(F.col("id").alias("anchor_id"), "key"), matches, limit
    )
    return edges.select("anchor_id", "position", "id", "distance").toDF(
        "id", "position", "neighbor_id", "distance"
    )


def search_phrases(
    phrases: DataFrame,
    descriptions: DataFrame,
    readings: DataFrame,
    locations: DataFrame,
    encoder: Encoder | None = None,
    limit: int = DEFAULT_TOP_K,
    describer: Describer = banded_sentence,
) -> DataFrame:
    """Return the `limit` described readings that are semantically closest to each free-text `phrase`.

    Each stored description is concatenated with the describer's sentence, so a 'scorching' day also matches 'very hot'.
    Without an `encoder`, term vectors are learnt from the combined texts and the readings' measures, and a phrase with
    no known terms has no results. With one, the texts are re-encoded, as stored vectors may come from another encoder.
    """
    texts = descriptions.select("id", "weather_description").dropna()
    combined_text = F.concat_ws(
        "; ", "weather_description", describer(*map(F.col, MEASURES))
    )
    described_readings = texts.join(
        readings.select("id", "location_id", "reading_time", *MEASURES), "id"
    )
    query_phrases = phrases.dropna(subset="phrase").withColumns(
        {"key": F.col("phrase"), "anchor_id": F.lit(None)}
    )
    if encoder:
        members = neighbours.deduplicate_members(
            described_readings.select("id", combined_text.alias("key")), limit
        )
        vector = encode_text("key", encoder, encoder.dimension)
        queries, members = (
            df.withColumn("embedding", vector)
            for df in (query_phrases.select("key").distinct(), members)
        )
    else:
        with_longitude = with_location(
            described_readings, locations.select("id", "longitude")
        )
        corpus = checkpoint(with_longitude.withColumn("wording", combined_text))
        queries = meanings.embed_phrases(
            query_phrases, meanings.learn_term_vectors(corpus)
        )
        vectors = with_vector_key(
            corpus.select("id", meanings.build_reading_vector().alias("embedding"))
        )
        members = neighbours.deduplicate_members(vectors, limit)

    # Phrases that differ only in out-of-vocabulary words share a vector, so deduplicate before searching.
    keyed_queries = checkpoint(
        with_vector_key(queries.withColumnRenamed("key", "phrase"))
    )
    distinct_queries = checkpoint(
        keyed_queries.select("key", "embedding").dropDuplicates(["key"])
    )
    matches = neighbours.exact_matches(distinct_queries, checkpoint(members), limit)
    query_phrases = query_phrases.drop("key").join(
        prepare_skew_join_lookup(keyed_queries.select("phrase", "key")), "phrase"
    )
    ranked = checkpoint(neighbours.rank_neighbours(query_phrases, matches, limit))
    results = with_reading_details(
        ranked.join(prepare_skew_join_lookup(filter_by_ids(texts, ranked)), "id"),
        readings,
        locations,
    )
    output_columns = [
        "position",
        "id",
        "location_name",
        "reading_time",
        *MEASURES,
        "weather_description",
        "distance",
    ]
    return results.select(*phrases.columns, *output_columns)


def with_reading_details(
    matches: DataFrame, readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add each matched reading's location name, time and measures, joining on `id`.

    Ties are broken by lowest id, so even large result sets tend to reference few readings. The readings table is
    filtered to those ids during the scan.
    """
    matches = checkpoint(matches)
    details = filter_by_ids(
        readings.select("id", "location_id", "reading_time", *MEASURES), matches
    )
    return matches.join(
        prepare_skew_join_lookup(
            with_location(details, locations.select("id", "name"))
        ),
        "id",
    )


def with_anchor_location(matches: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace the anchor's `location_id` with the location name, as `anchor_location`."""
    joined = with_location(matches, locations.select("id", "name"))
    return joined.withColumnRenamed("location_name", "anchor_location").drop(
        "location_id"
    )
