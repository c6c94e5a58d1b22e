"""Streaming versions of the batch load jobs.

These queries are stateless. Deduplicating with a watermark would also drop new readings that arrive late, so each
micro-batch is instead deduplicated against the affected target partitions. This also makes replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.wording import Describer, banded_sentence
from skytally.jobs.embed import embed_pending
from skytally.jobs.ingest import ingest
from skytally.operators.flatten import warehouse_rows
from skytally.operators.reconciling import find_new_rows
from skytally.schemas import (
    EMBEDDING_DIMENSION,
    LOCATIONS,
    READINGS,
    RESPONSES,
    WAREHOUSE,
    TableSpec,
)
from skytally.sources.encoders import Encoder
from skytally.sources.parts import collect_distinct_days
from skytally.sources.store import Store
from skytally.streaming.feed import FileStreamSource


def start_ingest(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Ingest responses as they arrive, including those from late or repeated runs."""
    return feed.start(
        RESPONSES, "ingest", store, lambda responses, _: ingest(store, responses)
    )


def start_sync(
    feed: FileStreamSource, output: Store, spec: TableSpec = WAREHOUSE
) -> StreamingQuery:
    """Sync new readings to the warehouse. Progress is tracked by file, not event time, so late data is included."""
    warehouse = output.table(spec).create()

    def sync_batch(readings: DataFrame, _: int) -> None:
        incoming_df = warehouse_rows(readings, feed.source.read(LOCATIONS))
        warehouse.append(
            find_new_rows(
                incoming_df,
                warehouse.read(collect_distinct_days(readings, "reading_time")),
            )
        )

    return feed.start(READINGS, spec.name, output, sync_batch)


def start_embedding(
    feed: FileStreamSource,
    store: Store,
    encoder: Encoder,
    describer: Describer = banded_sentence,
    dimension: int = EMBEDDING_DIMENSION,
) -> StreamingQuery:
    """Generate descriptions and embeddings for new, complete readings, and update the store's index if it exists."""

    def embed_batch(readings: DataFrame, _: int) -> None:
        embed_pending(store, readings, encoder, describer, dimension)

    return feed.start(READINGS, "embed", store, embed_batch)
