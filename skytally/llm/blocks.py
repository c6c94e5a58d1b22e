"""Run vectorized text processing inside Spark tasks, in blocks of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.arrays import lengths_to_offsets, run_offsets

# Sized so that the arrays derived from one block fit in a core's CPU cache.
BLOCK_BYTES = 1 << 19
# Fixed per-row overhead, so that a byte limit also bounds the row count.
ROW_BYTES = 64
BATCH_BYTES = 12 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts. Each block exceeds `block_bytes` by at most the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes)
        )
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including the same per-row overhead as `text_blocks`."""
    return (
        docs.agg(
            F.sum(
                F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
            )
        ).first()[0]
        or 0
    )


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch byte limit, unless it is already configured, and return `df` unchanged.

    Spark's default suits narrow rows. With documents, both the JVM and Python hold several copies of a 64 MB batch.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(BATCH_BYTES)))
    return df


def annotate_in_blocks(
    docs: DataFrame,
    annotate: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    inputs: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Add the columns in `schema`, replacing any existing columns with the same names.

    `annotate` computes them for each block of rows from `inputs`, the first of which must be the text. No other column
    leaves the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            annotate(*(array[block] for array in arrays))
            for block in text_blocks(arrays[0], block_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    passthrough_columns = (
        column(name) for name in docs.columns if name.lower() not in output_schema.names
    )
    # Use a generator so the UDF is evaluated once. A filter on a projected column would duplicate the UDF call.
    return limit_arrow_batch_bytes(docs).select(
        *passthrough_columns, F.inline(F.array(annotate_batch(*inputs)))
    )


def column(name: str) -> Column:
    """Return a column reference with the name quoted, so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
