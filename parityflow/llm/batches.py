"""Runs Python on texts and rows, one Arrow batch at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

Columns = list[list]


def map_rows(
    df: DataFrame, schema: str, start: Callable[[], Callable[..., Iterator[tuple]]], last: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Turn each batch of ``df`` into rows of ``schema``.

    ``start`` runs once in each task and returns a function that takes the batch's
    columns as lists and yields result rows. Rows go out in small batches, so a task
    holds a bounded number of results whatever the size of its partition. With ``last``, the
    function is called once more with empty columns when the partition ends. ``size`` bounds the rows of a call.
    """
    result, width = T._parse_datatype_string(schema), len(df.columns)

    def run(batches):
        rows_of = start()
        arrow = to_arrow_schema(result)
        pieces = (b.slice(i, size) for b in batches for i in range(0, len(b), size)) if size else batches
        columns = ([c.to_pylist() for c in piece.columns] for piece in pieces)
        for lists in itertools.chain(columns, [[[]] * width] if last else []):
            out: list[tuple] = []
            for row in rows_of(*lists):
                out.append(row)
                if len(out) == 2000:
                    yield _batch(out, arrow)
                    out = []
            if out:
                yield _batch(out, arrow)

    return df.mapInArrow(run, result)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema
    )


def per_text(schema: str, start: Callable[[], Callable[[list[str]], list]]) -> Callable[[Column], Column]:
    """A column function that computes one value of type ``schema`` from each whole text.

    ``start`` runs once in each task and returns a function from a list of texts to their
    results. A null text is passed as an empty one. Spark bounds the bytes of a batch.
    """
    kind = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results, arrow = start(), to_arrow_type(kind)
        for batch in batches:
            yield pa.array(results([t or "" for t in batch.to_pylist()]), type=arrow)

    return F.arrow_udf(run, kind)
