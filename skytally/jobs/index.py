"""A persisted inverted file (IVF) index, partitioned by cosine list so that a search scans only a few partitions.

Every reading has an entry, but vectors are deduplicated within each load: only the entry with the lowest id stores the
vector, and the others reference it by `key`. Each distinct vector is therefore assigned, shuffled and written once.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators import neighbours
from skytally.operators.cosine_lists import CosineLists, train_lists
from skytally.operators.frames import (
    SORTED_ROWS_PER_TASK,
    prepare_skew_join_lookup,
    broadcast_if_small,
    salted_join,
    compute_num_partitions,
)
from skytally.operators.keys import filter_by_ids, build_key_range_filter
from skytally.operators.recall import compute_recall_by_probes
from skytally.operators.search import DEFAULT_TOP_K, get_nonzero_keyed_vectors
from skytally.schemas import EMBEDDINGS, TableSpec, to_ddl
from skytally.sources.encoders import ModelMismatchError
from skytally.sources.files import checkpoint, landed
from skytally.sources.store import Store
from skytally.sources.tables import Table

CENTROIDS = TableSpec("index_centroids", {"list_id": "int", "centroid": "array<float>"})
LISTS = TableSpec(
    "index_lists",
    {**EMBEDDINGS.columns, "key": "string", "distance": "double", "list_id": "int"},
    partitioned_by="list_id",
    gathered=False,
)

# About 30 MB of vectors.
_BROADCAST_VECTORS = 20_000
_MAX_BROADCAST_IDS = 2_000_000
_MAX_PUSHDOWN_IDS = 256


class VectorIndex:
    """A store's IVF index. `lists` is None if there were no valid vectors at build time."""

    def __init__(self, store: Store, lists: CosineLists | None):
        self.store, self.lists = store, lists

    @classmethod
    def open(cls, store: Store) -> "VectorIndex":
        """Load the index. Raise `ModelMismatchError` if the store's texts were re-embedded after it was built."""
        centroids = store.table(CENTROIDS)
        lists = CosineLists.from_frame(centroids.read())
        if centroids.properties().get("generation") != _get_embedding_generation(store):
            raise ModelMismatchError(
                f"the index in {store.root} holds another model's vectors: build it again"
            )
        return cls(store, lists)

    @classmethod
    def build(
        cls,
        store: Store,
        embeddings: DataFrame,
        lists: int = 100,
        by_text: bool = False,
    ) -> "VectorIndex":
        """Train the lists and index every valid vector. Readers see the new index only once the centroids are written.

        Set `by_text` if all vectors were encoded from their texts in a single run, so only one per text has to be read.
        """
        with _split_entries_and_vectors(embeddings, by_text) as (entries, vectors):
            index = cls(store, train_lists(vectors, lists))
            index._table().replace(index._filed(entries, vectors))
        centroids = (
            index.lists.to_frame()
            if index.lists
            else store.spark.createDataFrame([], to_ddl(CENTROIDS.columns))
        )
        store.table(CENTROIDS).replace(
            centroids, {"generation": _get_embedding_generation(store), "lists": lists}
        )
        return index

    def append(
        self,
        embeddings: DataFrame,
        id_range: Column | None = None,
        encoded_load: int | None = None,
    ) -> int:
        """Append valid vectors that are not yet indexed, using the existing centroids, and return the number added.

        `id_range` prunes the files scanned in both tables. If the rows have a `load` column, `encoded_load` can
        identify a load whose vectors were encoded from their texts in a single run.
        """
        table = self._table()
        embeddings = embeddings if id_range is None else embeddings.filter(id_range)
        is_encoded = (
            F.lit(False) if encoded_load is None else F.col("load") == encoded_load
        )
        unindexed = embeddings.select("id", is_encoded.alias("is_encoded")).join(
            table.read(id_range), "id", "left_anti"
        )
        with landed(
            unindexed.groupBy("id").agg(F.bool_and("is_encoded").alias("is_encoded"))
        ) as missing:
            if missing.isEmpty():
                return 0
            by_text = missing.filter(~F.col("is_encoded")).isEmpty()
            candidates = embeddings.filter(
                build_key_range_filter(missing, "id")
                & (is_encoded if by_text else F.lit(True))
            )
            with _split_entries_and_vectors(
                candidates, by_text, missing.select("id")
            ) as (entries, vectors):
                return table.append(self._filed(entries, vectors))

    def entries(self, where: Column | None = None) -> DataFrame:
        """Return the indexed readings without vectors. `appended` flags those added after the lists were trained."""
        return self._table().read_marking_appended("appended", where).drop("embedding")

    def vectors(self, where: Column | None = None) -> DataFrame:
        """Return the index entries joined with their vectors."""
        return self._with_embedding(self.entries(where)).select(
            *LISTS.columns, "appended"
        )

    def with_centroids(self) -> DataFrame:
        return self.vectors().join(
            F.broadcast(self.store.read(CENTROIDS)), "list_id", "left"
        )

    def near(self, vector: Sequence[float], probes: int) -> DataFrame:
        """Return the vectors in the `probes` lists nearest to the query vector."""
        list_filter = (
            F.col("list_id").isin(self.lists.nearest_to(vector)[:probes])
            if self.lists
            else None
        )
        return self._with_embedding(self.entries(list_filter), list_filter)

    def search(
        self,
        anchors: DataFrame,
        queries: DataFrame,
        probes: int = 10,
        limit: int = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Find the nearest neighbours of `(anchor_id, key, ...)` rows, given their `(key, embedding)` query vectors.

        Only the partitions of each query's `probes` nearest lists are scanned. Probing all lists gives exact results.
        """
        if self.lists is None:
            return neighbours.rank_neighbours(anchors, self.entries().limit(0), limit)
        probed_list_ids = [
            row[0]
            for row in queries.select(F.explode(self.lists.nearest(probes)))
            .distinct()
            .collect()
        ]
        members = self._listed(limit, F.col("list_id").isin(probed_list_ids))
        return neighbours.rank_neighbours(
            anchors,
            neighbours.search_probed_lists(queries, members, probes, limit + 1),
            limit,
        )

    def recall(
        self,
        queries: DataFrame,
        probe_counts: Sequence[int],
        limit: int = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Compute recall and fraction of vectors scanned per probe count for indexed `(key, embedding, anchors)`."""
        members = self._listed(limit) if self.lists else None
        return compute_recall_by_probes(
            queries, members, self.entries(), probe_counts, limit
        )

    def _listed(
        self, limit: int, where: Column | None = None
    ) -> neighbours.ListedMembers:
        members = neighbours.deduplicate_members(
            self.entries(where).select("id", "key", "list_id", "distance"), limit + 1
        )
        return neighbours.ListedMembers.of(
            self.lists, self._with_embedding(members, where)
        )

    def _with_embedding(
        self, df: DataFrame, list_filter: Column | None = None
    ) -> DataFrame:
        stored_vectors = (
            self._table()
            .read(list_filter)
            .select("key", "embedding")
            .filter(F.isnotnull("embedding"))
        )
        return df.join(
            prepare_skew_join_lookup(stored_vectors.dropDuplicates(["key"])).hint(
                "merge"
            ),
            "key",
            "left",
        )

    def _filed(self, entries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Build the index rows to write, range-partitioned and sorted by list with a bounded partition size."""
        df = _broadcast_join(entries, checkpoint(self._assigned(vectors)), "key")
        df = df.withColumn(
            "embedding", F.when(F.col("id") == F.col("carrier"), F.col("embedding"))
        )
        num_partitions = compute_num_partitions(
            self.store.spark,
            vectors.agg(F.sum("weight")).first()[0] or 0,
            SORTED_ROWS_PER_TASK,
        )
        sort_columns = "list_id", "key", "id"
        return (
            df.select(*LISTS.columns)
            .repartitionByRange(num_partitions, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )

    def _assigned(self, vectors: DataFrame) -> DataFrame:
        if self.lists is None:
            return vectors.withColumns(
                {
                    "list_id": F.lit(None).cast("int"),
                    "distance": F.lit(None).cast("double"),
                }
            )
        return self.lists.assign(vectors)

    def _table(self) -> Table:
        """Return the lists table, named by centroid hash so that an interrupted rebuild cannot mismatch the two."""
        digest = hashlib.sha256(
            self.lists.centroids.tobytes() if self.lists else b""
        ).hexdigest()[:16]
        return self.store.table(LISTS.named(f"{LISTS.name}_{digest}"))


@contextmanager
def _split_entries_and_vectors(
    embeddings: DataFrame, by_text: bool, ids: DataFrame | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split the valid rows, optionally filtered to `ids`, into narrow entries and their distinct vectors.

    Entries are `(id, weather_description, key)`. Vectors are `(key, embedding, weight, carrier)`, where `weight` is
    the number of entries sharing the vector and `carrier` is their lowest id.
    """
    dedup_key = "weather_description" if by_text else "key"
    embeddings = embeddings.select(*EMBEDDINGS.columns)
    metadata = (embeddings if by_text else get_nonzero_keyed_vectors(embeddings)).drop(
        "embedding"
    )
    if ids is not None:
        # A semi-join would be pushed down below the hashing, which would shuffle the vectors.
        metadata = metadata.join(broadcast_if_small(ids, _MAX_BROADCAST_IDS), "id")
    with (
        nullcontext(metadata) if by_text and ids is None else landed(metadata)
    ) as entries:
        groups = checkpoint(
            entries.groupBy(dedup_key).agg(
                F.min("id").alias("id"), F.count("*").alias("weight")
            )
        )
        representatives = get_nonzero_keyed_vectors(
            _filter_by_ids(embeddings, groups)
        ).join(groups.hint("merge"), ["id", dedup_key])
        representatives = checkpoint(representatives.dropDuplicates([dedup_key]))
        vectors = representatives.select(
            "key", "embedding", "weight", F.col("id").alias("carrier")
        )
        if by_text:
            entries = _broadcast_join(
                entries, representatives.select(dedup_key, "key"), dedup_key
            )
            merged = vectors.groupBy("key").agg(
                F.first("embedding"), F.sum("weight"), F.min("carrier")
            )
            vectors = checkpoint(merged.toDF(*vectors.columns))
        yield entries, vectors


def _filter_by_ids(embeddings: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter to the given ids. Small sets are pushed down as equality predicates to enable file skipping."""
    ids = [row.id for row in ids_df.select("id").dropna().take(_MAX_PUSHDOWN_IDS + 1)]
    if len(ids) > _MAX_PUSHDOWN_IDS:
        return filter_by_ids(embeddings, ids_df)
    return embeddings.filter(
        " OR ".join(f"id = {reading_id}" for reading_id in ids) or "false"
    )


def _broadcast_join(entries: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    if lookup.count() > _BROADCAST_VECTORS:
        return salted_join(entries, lookup.hint("merge"), join_key, "id")
    return entries.join(F.broadcast(lookup), join_key)


def _get_embedding_generation(store: Store) -> str | None:
    """Return the generation id of the store's embeddings, which changes on every full re-embedding."""
    return store.table(EMBEDDINGS).properties().get("generation")
