"""Glue between DataFrames and the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Batches = Iterator[pa.RecordBatch]
ColumnBatch = Mapping[str, Any]


def to_utf8_bytes(text: str | Column) -> Column:
    """A text's bytes; none for null. In Python, ``bytes.split()`` then gives its words."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def map_text(
    text: str | Column, returns: str, measure: Callable[[bytes], Any]
) -> Column:
    """The column of ``measure(bytes of the text)``, computed in Arrow batches."""
    return map_text_with_setup(text, returns, lambda: measure)


def map_text_with_setup(
    text: str | Column, returns: str, setup: Callable[[], Callable[[bytes], Any]]
) -> Column:
    """As :func:`per_text`, for a function that each task must first build with ``setup``."""
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = setup()
        for texts in batches:
            yield pa.array([measure(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(measure_texts, data_type)(to_utf8_bytes(text))


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[ColumnBatch]],
    returns: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its batches as columns by name."""
    schema = StructType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return rows.mapInArrow(run, schema)


def table_to_columns(table: pa.Table | pa.RecordBatch) -> dict[str, Any]:
    return dict(zip(table.column_names, table.columns))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every ``range(start, start + length)``, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def stream_groups(batches: Batches, key: str) -> Iterator[Batches]:
    """The groups of rows sorted by an integer key, each as a stream that is never held whole."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise([*find_run_starts(keys), len(keys)]):
                yield keys[start], batch[start:stop]

    for _, group in groupby(pieces(), key=itemgetter(0)):
        yield (piece for _, piece in group)


def batch_by_group(batches: Batches, key: str, min_rows: int) -> Iterator[pa.Table]:
    """Tables of about ``min_rows`` that split no group. The rows come sorted by an integer key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cut = find_run_starts(keys)[-1]
        ends_a_group = cut > 0 or (held and held[-1][key][-1].as_py() != keys[0])
        if ends_a_group and sum(map(len, held)) + cut >= min_rows:
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = [batch[cut:]]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
