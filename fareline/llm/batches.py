"""Run a function of texts over a DataFrame's Arrow batches, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
#: For work whose arrays take many times the bytes that they are made from.
SMALL_SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text, or one longer row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def small_slices(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``SMALL_SLICE_BYTES`` of ``content``, or one longer row."""
    for batch in batches:
        yield from text_slices(batch, content, SMALL_SLICE_BYTES)


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: str,
    function: Callable[[list[str]], Sequence[Sequence]],
) -> DataFrame:
    """The columns ``keep`` of every row, then those that ``function`` returns for its text.

    ``fields`` declares the new columns as DDL. ``function`` gets a list of texts, a null one
    as the empty string, and returns one sequence per new column.
    """
    schema = StructType([*rows.select(*keep).schema.fields, *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                made = function([t or "" for t in part.column("_text").to_pylist()])
                columns = [part.column(i).cast(arrow[i].type) for i in range(kept)]
                columns += [pa.array(c, type=arrow[kept + i].type) for i, c in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.select(*keep, rows[text].alias("_text")).mapInArrow(run, schema)


def filter_texts(rows: DataFrame, text: str, function: Callable[[list[str]], Sequence[bool]]) -> DataFrame:
    """The rows, with all their columns, for whose text ``function`` returns true."""
    position = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([str(i) for i in range(batch.num_columns)])
            for part in text_slices(named, str(position)):
                mask = function([t or "" for t in part.column(position).to_pylist()])
                kept = part.filter(pa.array(mask, type=pa.bool_()))
                yield pa.RecordBatch.from_arrays(kept.columns, schema=batch.schema)

    return rows.mapInArrow(run, rows.schema)
