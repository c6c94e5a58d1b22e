"""Generate descriptions and embeddings for readings. The embeddings table has one row per id, all from one model."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.wording import Describer, banded_sentence
from skytally.jobs.index import CENTROIDS, VectorIndex
from skytally.operators.embeddings import (
    with_description,
    embed_distinct_descriptions,
    is_complete,
    pending,
    with_embeddings,
)
from skytally.operators.keys import filter_by_ids, build_key_range_filter
from skytally.schemas import (
    EMBEDDINGS,
    EMBEDDING_COLUMNS,
    EMBEDDING_DIMENSION,
    READINGS,
    TableSpec,
)
from skytally.sources.encoders import Encoder, ModelMismatchError
from skytally.sources.files import checkpoint, landed
from skytally.sources.store import Store

DESCRIPTIONS = TableSpec(
    "reading_descriptions",
    {
        "id": "bigint",
        "location_id": "bigint",
        "reading_time": "timestamp",
        "weather_description": "string",
    },
)
SENTENCE_VECTORS = TableSpec("sentence_vectors", EMBEDDING_COLUMNS)


def read_stored_vectors(store: Store) -> DataFrame:
    """Read the rows that have an embedding, which are the input to searches."""
    return store.read(EMBEDDINGS, F.col("has_vector"))


def read_embedded_ids(store: Store) -> DataFrame:
    """Read the ids of the rows that have an embedding."""
    return read_stored_vectors(store).select("id")


def embed_pending(
    store: Store,
    readings: DataFrame,
    encoder: Encoder,
    describer: Describer = banded_sentence,
    dimension: int = EMBEDDING_DIMENSION,
) -> int:
    """Describe and embed complete readings that have no embedding yet, and return their count.

    Matching rows stored without an embedding are replaced in the same write. If the store has an index, the new
    vectors are appended to it, along with any missed by an interrupted run. A model or dimension that differs from
    the table's is rejected before anything is written.
    """
    table = store.table(EMBEDDINGS)
    id_range_filter = build_key_range_filter(readings, "id")
    _require_matching_model(store, encoder)
    index = VectorIndex.open(store) if store.table(CENTROIDS).exists() else None

    pending_readings = pending(
        readings,
        table.create().read(F.col("has_vector") & id_range_filter).select("id"),
    )
    with landed(
        with_description(pending_readings, describer)
        .select("id", "weather_description")
        .dropna()
    ) as texts:
        embeddings, metadata, count = (
            with_embeddings(texts, encoder, dimension),
            _model_metadata(encoder),
            texts.count(),
        )
        unembedded = checkpoint(table.read(~F.col("has_vector")).drop("embedding"))
        backfilled_ids = checkpoint(filter_by_ids(texts.select("id"), unembedded))
        if backfilled_ids.isEmpty():
            table.append(embeddings, properties=metadata)
        else:
            embeddings = embeddings.unionByName(
                unembedded.join(backfilled_ids, "id", "left_anti"),
                allowMissingColumns=True,
            )
            table.append(embeddings, replacing=["false"], properties=metadata)

    if index:
        encoded_load = table.last_load() if count else None
        index.append(
            table.read(F.col("has_vector"), with_load=True),
            id_range_filter,
            encoded_load,
        )
    return count


def reembed_all(
    store: Store, encoder: Encoder, dimension: int = EMBEDDING_DIMENSION
) -> int:
    """Encode all stored texts with another model into a new version, and rebuild the store's index if it has one."""
    texts = checkpoint(store.read(EMBEDDINGS).select("id", "weather_description"))
    metadata = _model_metadata(encoder) | {"generation": uuid.uuid4().hex}
    count = store.table(EMBEDDINGS).replace(
        with_embeddings(texts, encoder, dimension), metadata
    )
    if store.table(CENTROIDS).exists():
        VectorIndex.build(
            store,
            read_stored_vectors(store),
            store.table(CENTROIDS).properties()["lists"],
            by_text=True,
        )
    return count


def describe_all(
    store: Store, encoder: Encoder, describer: Describer = banded_sentence
) -> None:
    """Write a description for every complete reading, and one embedding per distinct description.

    This is sufficient for search and hundreds of times smaller than storing an embedding per reading.
    """
    descriptions = store.table(DESCRIPTIONS)
    complete_readings = store.read(READINGS, is_complete())
    descriptions.replace(
        with_description(complete_readings, describer).dropna(
            subset="weather_description"
        )
    )
    store.table(SENTENCE_VECTORS).replace(
        embed_distinct_descriptions(descriptions.read(), encoder)
    )


def _model_metadata(encoder: Encoder) -> dict:
    return {"model": encoder.name, "dimension": encoder.dimension}


def _require_matching_model(store: Store, encoder: Encoder) -> None:
    """Raise `ModelMismatchError` if the encoder's model or dimension differs from that of the stored embeddings.

    Imported embeddings have no model metadata, so only their dimension is checked.
    """
    table = store.table(EMBEDDINGS)
    metadata = table.properties()
    if table.exists() and "dimension" not in metadata:
        sample_row = (
            read_stored_vectors(store).select(F.array_size("embedding")).first()
        )
        metadata = {"dimension": sample_row[0]} if sample_row else {}
    for name, value in _model_metadata(encoder).items():
        if metadata.get(name, value) != value:
            raise ModelMismatchError(
                f"{table.path} holds vectors of {name} {metadata[name]}, not {value}: embed all again"
            )
