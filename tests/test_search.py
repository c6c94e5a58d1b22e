"""Tests for exact and approximate vector search and the stored index, against a brute-force NumPy reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.jobs.embed import read_stored_vectors
from skytally.jobs.index import CENTROIDS, VectorIndex
from skytally.jobs.similar import find_similar
from skytally.operators import neighbours, search
from skytally.operators.cosine_lists import CosineLists, train_lists
from skytally.operators.embeddings import with_description
from skytally.plans import similarity
from skytally.schemas import EMBEDDINGS, LOCATIONS, READINGS, SEARCH_PHRASES
from skytally.sources.encoders import HashingEncoder
from skytally.sources.files import checkpoint
from skytally.sources.store import Store
from tests.helpers import (
    assert_same_rows,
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


class PairwiseDistances:
    """Ground-truth rounded cosine distances between vectors by id. The distance to a zero vector is infinite."""

    def __init__(self, vectors: dict[int, list[float]]):
        self.ids = np.array(sorted(vectors))
        matrix = np.array(
            [vectors[vector_id] for vector_id in self.ids], dtype=np.float32
        ).astype(np.float64)
        with np.errstate(invalid="ignore"):
            self.units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def distances(self, anchor: int) -> np.ndarray:
        return np.nan_to_num(
            np.round(1 - self.units @ self.units[self.ids.searchsorted(anchor)], 6),
            nan=np.inf,
        )

    def nearest(self, anchor: int, mask: np.ndarray | bool = True) -> list[tuple]:
        candidates = (self.ids != anchor) & mask
        ranked = sorted(
            zip(
                self.distances(anchor)[candidates].tolist(),
                self.ids[candidates].tolist(),
            )
        )[:5]
        return [
            (anchor, rank, id_, None if dist == np.inf else dist)
            for rank, (dist, id_) in enumerate(ranked, 1)
        ]

    def recall(self, results: list[tuple], anchors: list[int]) -> float:
        """Validate the distances and ordering of `(anchor, position, id, distance)` rows and return their recall."""
        exact = {anchor: self.nearest(anchor) for anchor in anchors}
        for anchor, _, other, distance in results:
            assert other != anchor and distance == pytest.approx(
                self.distances(anchor)[self.ids.searchsorted(other)]
            )
        assert sorted(results) == sorted(
            results, key=lambda row: (row[0], row[3], row[2])
        )
        assert len({(anchor, other) for anchor, _, other, _ in results}) == len(results)
        return sum(row[3] <= exact[row[0]][-1][3] for row in results) / sum(
            map(len, exact.values())
        )


def make_embeddings_df(spark, vectors):
    return make_df(
        spark,
        EMBEDDINGS,
        (dict(id=vector_id, embedding=vector) for vector_id, vector in vectors.items()),
    )


def assert_assigned_to_nearest_centroid(
    assignments: list[tuple], reference: PairwiseDistances
) -> None:
    ids, list_ids, centroids, distances = map(np.array, zip(*sorted(assignments)))
    assert ids.tolist() == reference.ids.tolist()
    assert len(np.unique(centroids, axis=0)) == len(set(list_ids)) and set(
        list_ids
    ) <= set(range(100))
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
    assert np.allclose(
        distances, 1 - np.sum(reference.units * centroids, axis=1), atol=1e-6
    )
    assert np.allclose(
        distances,
        1 - np.max(reference.units @ np.unique(centroids, axis=0).T, axis=1),
        atol=1e-6,
    )


@pytest.fixture(scope="module")
def awkward():
    """Edge-case vectors: clusters, noise, a duplicate on a third of the ids, scaled copies, ties and zero vectors."""
    rng = np.random.default_rng(5)
    clustered = (
        np.repeat(rng.normal(size=(8, 12)), 20, axis=0)
        + rng.normal(size=(160, 12)) * 0.2
    )
    scaled = [clustered[0] * factor for factor in (0.5, 2, 4, 1e-20)]
    noise = rng.normal(size=(40, 12))
    duplicates = [clustered[5]] * 120
    vectors = np.vstack(
        [clustered, noise, duplicates, scaled, np.eye(12), np.zeros((3, 12))]
    )
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))


@pytest.fixture(scope="module")
def given(spark, data_root):
    """Return the sample dataset's path, reference distances for its non-zero vectors, and each location's anchor."""
    store = Store(spark, str(data_root / "sf0.01"))
    vectors = {
        key: vector
        for key, vector in collect_rows(store.read(EMBEDDINGS), "id", "embedding")
        if any(vector or ())
    }
    readings = sorted(
        collect_rows(store.read(READINGS), "reading_time", "location_id", "id")
    )
    anchors = {
        location: reading_id
        for _, location, reading_id in readings
        if reading_id in vectors
    }
    return store.root, PairwiseDistances(vectors), list(anchors.values())


@pytest.mark.parametrize(
    ("block_rows", "anchors"),
    [(4096, 400), (50, 40), (6, 400)],
    ids=["few members", "few queries", "tiled lists"],
)
def test_exact_search_strategies_match_brute_force(spark, awkward, block_rows, anchors):
    vectors = search.with_vector_key(make_embeddings_df(spark, awkward))
    anchors_df = vectors.filter(F.col("id") < anchors).select(
        F.col("id").alias("anchor_id"), "key"
    )
    members = checkpoint(neighbours.deduplicate_members(vectors, 6))
    matches = neighbours.exact_matches(
        search.build_anchor_queries(anchors_df, vectors), members, 6, block_rows
    )
    actual = collect_rows(
        neighbours.rank_neighbours(anchors_df, matches, 5),
        "anchor_id",
        "position",
        "id",
        "distance",
    )
    reference = PairwiseDistances(awkward)
    assert_same_rows(
        actual,
        [
            row
            for anchor in awkward
            if anchor < anchors
            for row in reference.nearest(anchor)
        ],
    )


def test_anchor_is_latest_embedded_reading_and_zero_vectors_rank_last(spark, store):
    readings = make_readings(
        spark, {1: [(0,), (1,), (2,), (3,)], 2: [(0,), (1,)], 3: [(0,)]}
    )
    locations = make_locations(spark, "Aldmoor", "Brackwell", "Corrin")
    store.table(EMBEDDINGS).append(
        make_embeddings_df(spark, {1: [0, 3], 2: [1, 0], 3: None, 5: [7, 0], 6: [0, 0]})
    )
    store.table(READINGS).append(readings)
    store.table(LOCATIONS).append(locations)
    vectors = read_stored_vectors(store)

    def collect_similar(name, probes=None):
        return collect_rows(
            find_similar(store, name, probes=probes), "anchor_id", "id", "distance"
        )

    assert collect_similar("Aldmoor") == [(2, 5, 0), (2, 1, 1), (2, 6, None)]
    assert collect_similar("Brackwell") == [(6, 1, None), (6, 2, None), (6, 5, None)]
    assert collect_similar("Corrin") == collect_similar("Nowhere") == []
    all_matches = collect_rows(
        search.find_similar_per_location(vectors, readings),
        "anchor_id",
        "id",
        "distance",
    )
    assert_same_rows(
        all_matches, collect_similar("Aldmoor") + collect_similar("Brackwell")
    )
    VectorIndex.build(store, vectors)
    assert [collect_similar("Aldmoor", probes) for probes in (1, 2)] == [
        [(2, 5, 0)],
        [(2, 5, 0), (2, 1, 1)],
    ]


def test_embed_and_search_matches_brute_force(spark, data_root):
    store = Store(spark, str(data_root / "sf0.001"))
    described_df = with_description(store.read(READINGS)).dropna(
        subset="weather_description"
    )
    descriptions = collect_by_key(described_df, "id", "weather_description")
    reference = PairwiseDistances(
        dict(zip(descriptions, HashingEncoder().load()(list(descriptions.values()))))
    )
    anchors = {
        location: id_
        for _, location, id_ in sorted(
            collect_rows(described_df, "reading_time", "location_id", "id")
        )
    }
    names = collect_by_key(store.read(LOCATIONS), "id", "name")
    expected = [
        (
            names[location],
            position,
            anchor,
            descriptions[anchor],
            other,
            descriptions[other],
            distance,
        )
        for location in anchors
        for anchor, position, other, distance in reference.nearest(anchors[location])
    ]
    assert_same_rows(
        collect_rows(similarity.embed_and_search(spark, store.root)), expected
    )


def test_semantic_search_returns_readings_with_matching_measurements(spark, data_root):
    predicates = {
        "cold and very humid": lambda row: row.temperature_c < 10
        and row.humidity_percent >= 80,
        "very hot weather": lambda row: row.temperature_c >= 35,
        "mild, with calm winds": lambda row: 20 <= row.temperature_c < 28
        and row.wind_speed_kmh < 5,
        "sharp gusts at dusk": lambda row: 25 <= row.wind_speed_kmh < 50
        and "night" not in row.weather_description,
        "FROSTY": lambda row: row.temperature_c < 0,
        "very hot and dry with strong winds": lambda row: (
            row.temperature_c >= 32
            and row.humidity_percent < 45
            and row.wind_speed_kmh >= 40
        ),
        "cold, very humid weather with calm winds": lambda row: (
            row.temperature_c < 10
            and row.humidity_percent >= 80
            and row.wind_speed_kmh < 8
        ),
        "mild weather with light winds": lambda row: 20 <= row.temperature_c < 28
        and 5 <= row.wind_speed_kmh < 20,
        "sweltering with muggy air": lambda row: row.temperature_c >= 30
        and row.humidity_percent >= 65,
        "a frosty gale at daybreak": lambda row: row.temperature_c < 5
        and row.wind_speed_kmh >= 40,
    }
    assert set(similarity.EXAMPLE_PHRASES) <= predicates.keys()
    unmatched = ["heatwave", "show me a weather with", ""]
    rows = similarity.semantic_text_search(
        spark, str(data_root / "sf0.1"), [*predicates, *unmatched]
    ).collect()
    assert [(row.phrase, row.position) for row in rows] == [
        (text, n) for text in sorted(predicates) for n in range(1, 6)
    ]
    assert [row for row in rows if not predicates[row.phrase](row)] == []


def test_semantic_search_accepts_custom_encoder(spark, data_root):
    result = similarity.semantic_text_search(
        spark, str(data_root / "sf0.1"), ["sharp gusts at dusk"], HashingEncoder()
    )
    assert [
        "sharp gusts at dusk" in text for text in values(result, "weather_description")
    ] == [True] * 5


def test_logged_phrases_with_common_weather_term_return_five_matches(spark, data_root):
    store = Store(spark, str(data_root / "sf0.01"))
    matches = similarity.search_log_matches(spark, store.root)
    counts_df = matches.groupBy("phrase_id").agg(F.count_distinct("id").alias("ids"))
    counts = collect_by_key(counts_df, "phrase_id", "ids")
    phrases = collect_by_key(store.read(SEARCH_PHRASES), "phrase_id", "phrase")
    assert set(counts.values()) == {5} and all(
        phrases[phrase_id].strip() for phrase_id in counts
    )
    assert {
        phrase_id
        for phrase_id, phrase in phrases.items()
        if "muggy" in (phrase or "").split()
    } < counts.keys()


def test_similar_readings_pushes_down_id_filter(spark, data_root):
    assert "In(id, [" in get_executed_plan(
        similarity.similar_readings(spark, str(data_root / "sf0.01"))
    )


def test_train_lists_ignores_row_order_and_raises_if_not_converged(spark):
    points = np.random.default_rng(3).normal(size=(400, 4)).tolist()
    vectors = make_embeddings_df(spark, dict(enumerate(points))).withColumn(
        "weight", 1 + F.col("id") % 7
    )
    first, second = (
        train_lists(df, 6)
        for df in (vectors, vectors.orderBy(F.desc("id")).repartition(3))
    )
    assert np.allclose(first.centroids, second.centroids)
    with pytest.raises(RuntimeError, match="not settled"):
        train_lists(vectors, 6, max_passes=1)


def test_oversized_lists_are_split_into_cells_and_search_stays_exact(spark):
    points = np.random.default_rng(4).normal(size=(500, 3))
    by_id = dict(
        enumerate(
            [
                *points.tolist(),
                *(points[0] * 2.0**power for power in range(-20, 20) if power),
            ]
        )
    )
    vectors = search.with_vector_key(make_embeddings_df(spark, by_id))
    members = checkpoint(
        neighbours.deduplicate_members(vectors.select("id", "key", "embedding"), 6)
    )
    ivf_lists = CosineLists(spark, np.array([[1.0, 0, 0], [-1, 0, 0]]))
    indexed = neighbours.ListedMembers.of(
        ivf_lists, ivf_lists.assign(members), block_rows=25
    )
    assert (
        len(indexed.levels) > 1
        and max(values(indexed.members.groupBy("cell").count(), "count")) <= 25
    )

    anchors_df = vectors.select(F.col("id").alias("anchor_id"), "key")
    result = neighbours.rank_neighbours(
        anchors_df, neighbours.search_with_pruning(members, indexed, 6), 5
    )
    reference = PairwiseDistances(by_id)
    assert_same_rows(
        collect_rows(result.drop("key")),
        [row for anchor in by_id for row in reference.nearest(anchor)],
    )


def test_ivf_build_assigns_nearest_centroids_and_converges(spark, given):
    data_dir, reference, _ = given
    assignments = sorted(collect_rows(similarity.ivf_build(spark, data_dir)))
    assert_assigned_to_nearest_centroid(assignments, reference)
    list_ids = np.array([row[1] for row in assignments])
    mean_distance = np.mean([row[3] for row in assignments])
    updated_mean = 1 - sum(
        np.linalg.norm(reference.units[list_ids == n].sum(axis=0))
        for n in set(list_ids)
    ) / len(list_ids)
    assert len(set(list_ids)) >= 50
    assert mean_distance - updated_mean <= 0.05 * mean_distance


def test_ivf_append_assigns_vectors_to_nearest_centroid(spark, given):
    data_dir, reference, _ = given
    result = similarity.ivf_append(spark, data_dir)
    assert_assigned_to_nearest_centroid(
        collect_rows(result.drop("appended")), reference
    )
    times = collect_by_key(Store(spark, data_dir).read(READINGS), "id", "reading_time")
    assert collect_by_key(result, "id", "appended") == {
        id_: times[id_] >= time_at(0) for id_ in reference.ids
    }


def test_ivf_search_has_high_recall_with_ten_probes_and_is_exact_with_all(spark, given):
    data_dir, reference, anchors = given
    columns = "anchor_id", "position", "id", "distance"
    assert (
        reference.recall(
            collect_rows(similarity.ivf_search(spark, data_dir), *columns), anchors
        )
        >= 0.9
    )
    exact = [row for anchor in anchors for row in reference.nearest(anchor)]
    assert_same_rows(
        collect_rows(similarity.ivf_search(spark, data_dir, probes=100), *columns),
        exact,
    )


def test_ivf_recall_matches_reference_for_each_probe_count(spark, given):
    data_dir, reference, anchors = given
    assignments = sorted(collect_rows(similarity.ivf_build(spark, data_dir)))
    list_ids = np.array([row[1] for row in assignments])
    centroids = {row[1]: np.array(row[2]) for row in assignments}

    def compute_expected_metrics(probes: int) -> tuple:
        results, scan_fractions = [], []
        for anchor in anchors:
            query_vector = reference.units[reference.ids.searchsorted(anchor)]
            probed_mask = np.isin(
                list_ids,
                sorted(centroids, key=lambda n: -query_vector @ centroids[n])[:probes],
            )
            results += reference.nearest(anchor, probed_mask)
            scan_fractions.append(probed_mask.mean())
        return (
            probes,
            len(anchors),
            reference.recall(results, anchors),
            float(np.mean(scan_fractions)),
        )

    assert_same_rows(
        collect_rows(similarity.ivf_recall(spark, data_dir)),
        map(compute_expected_metrics, (1, 2, 5, 10, 100)),
    )


def test_index_survives_interrupted_rebuild_and_append_is_idempotent(
    spark, store, awkward
):
    vectors = make_embeddings_df(spark, awkward)
    VectorIndex.build(store, vectors.filter("id < 200"), lists=8)
    with stop_at_publishing(CENTROIDS.name):
        VectorIndex.build(store, vectors, lists=3)
    index = VectorIndex.open(store)
    nonzero = {id_: vector for id_, vector in awkward.items() if any(vector)}
    assert [index.append(vectors) for _ in range(2)] == [
        sum(id_ >= 200 for id_ in nonzero),
        0,
    ]
    assert len(index.lists) == 8
    assignments = collect_rows(
        index.with_centroids(), "id", "list_id", "centroid", "distance"
    )
    assert_assigned_to_nearest_centroid(assignments, PairwiseDistances(nonzero))
    assert (
        "= 3)]"
        in get_executed_plan(index.vectors(F.col("list_id") == 3)).partition(
            "PartitionFilters"
        )[2]
    )


def test_vectors_appended_to_index_without_lists_are_unassigned(spark, store):
    VectorIndex.build(store, make_embeddings_df(spark, {1: [0, 0]}))
    index = VectorIndex.open(store)
    index.append(make_embeddings_df(spark, {1: [0, 0], 2: [1, 0]}))
    assert collect_rows(
        index.with_centroids(), "id", "list_id", "centroid", "distance"
    ) == [(2, None, None, None)]


def test_index_creates_lists_for_rare_directions_in_skewed_data(spark, store):
    vectors = [[scale] + [0] * 9 for scale in range(1, 3000)] + np.eye(10).tolist()
    assert (
        len(
            VectorIndex.build(
                store, make_embeddings_df(spark, dict(enumerate(vectors))), lists=20
            ).lists
        )
        == 10
    )


def test_neighbour_graph_covers_every_nonzero_vector(spark, given):
    data_dir, reference, _ = given
    edges = collect_rows(similarity.approx_neighbor_graph(spark, data_dir))
    assert len(edges) == 5 * len(reference.ids)
    assert reference.recall(edges, reference.ids.tolist()) >= 0.9


@pytest.mark.parametrize("noise", [0.2, 50], ids=["clustered", "shapeless"])
def test_neighbour_graph_maintains_recall_across_data_distributions(spark, noise):
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(30, 48)), 30, axis=0)
        + rng.normal(size=(900, 48)) * noise
    )
    vectors = dict(enumerate(points.tolist()))
    edges = collect_rows(
        search.build_neighbour_graph(make_embeddings_df(spark, vectors), block_rows=200)
    )
    assert len(edges) == 5 * len(vectors)
    assert PairwiseDistances(vectors).recall(edges, list(vectors)) >= 0.9


def test_index_deduplicates_vectors_per_load_and_restores_them_on_read(spark, store):
    vectors = {vector_id: [1.0, float(vector_id % 3)] for vector_id in range(90)}
    index = VectorIndex.build(
        store, make_embeddings_df(spark, vectors).filter("id < 60")
    )
    assert index.append(make_embeddings_df(spark, vectors)) == 30
    (stored_df,) = (
        df for name, df in store.read_all().items() if name.startswith("index_lists")
    )
    assert stored_df.filter(F.isnotnull("embedding")).count() == 6
    assert collect_by_key(index.vectors(), "id", "embedding") == vectors
    assert collect_by_key(
        index.near(vectors[1], 1), "id", "embedding"
    ) == dict.fromkeys(range(1, 90, 3), vectors[1])


def test_equivalent_phrases_are_deduplicated_before_search(spark, monkeypatch):
    readings = make_readings(
        spark,
        {1: [(24 * day, 40 if day % 2 else -20, 50, 10) for day in range(40)]},
        first_id=0,
    )
    texts = make_df(
        spark,
        EMBEDDINGS,
        (dict(id=n, weather_description="hot" if n % 2 else "icy") for n in range(40)),
    )
    phrases = ["icy", "so icy", "ICY, please", "icy"]
    phrases_df = make_df(
        spark,
        SEARCH_PHRASES,
        (dict(phrase_id=n, phrase=phrase) for n, phrase in enumerate(phrases)),
    )
    exact_matches = neighbours.exact_matches
    query_counts = []

    def exact_matches_spy(queries, *args):
        query_counts.append(queries.count())
        return exact_matches(queries, *args)

    monkeypatch.setattr(neighbours, "exact_matches", exact_matches_spy)
    result = search.search_phrases(
        phrases_df, texts, readings, make_locations(spark, "Aldmoor")
    )
    assert sorted(collect_rows(result, "phrase_id", "id")) == [
        (n, id_) for n in range(4) for id_ in range(0, 10, 2)
    ]
    assert query_counts == [1]
