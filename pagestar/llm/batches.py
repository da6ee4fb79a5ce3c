"""Running NumPy code over a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagestar.llm.words import text_bytes

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about 1 MB of text; a longer text is a piece of its own."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    pieces = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    edges = [0, *pieces.tolist(), batch.num_rows]
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(begin, end - begin)


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function from slices of docs (with a text column) to batches of the given schema."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield function(piece)

    return docs.mapInArrow(run, schema)


def packed(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows as lists, one row for each part: `part` and a list column for each of columns.

    Many small rows shuffle and compress far better this way; F.inline of the zipped lists undoes it.
    """
    order = np.argsort(parts, kind="stable")
    edges = np.flatnonzero(np.diff(parts[order], prepend=-1))
    offsets = pa.array(np.append(edges, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(parts[order][edges].astype(np.int32)), *lists], names=["part", *columns])


def part_bits(spark: SparkSession) -> int:
    """Bits of a hash that deal rows to parts: several parts for each of the session's shuffle partitions."""
    return max(10, (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
