"""Running a Python function over whole rows, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Batches = Iterator[list[pa.Array]]


def annotate(df: DataFrame, inputs: list[Column], fn: Callable[[Batches], Iterable[list]], result: StructType,
             most_rows: int | None = None) -> DataFrame:
    """``df``'s rows as the struct column ``row``, beside what ``fn`` works out for each of them.

    ``fn`` gets an iterator over batches, each a list of Arrow arrays (one per
    input column), and yields one list of value lists (one per result field)
    per batch, in order. It may read ahead. Since the original columns travel
    inside ``row``, no name of theirs can clash with a result. Batches are as
    large as Spark makes them, or of ``most_rows`` at most where results are large.
    """
    names = [f"in{i}" for i in range(len(inputs))]
    packed = df.select(F.struct("*").alias("row"), *[c.alias(n) for c, n in zip(inputs, names)])
    schema = StructType([StructField("row", packed.schema["row"].dataType), *result.fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        rows = []

        def feed():
            for whole in batches:
                step = most_rows or max(1, whole.num_rows)
                for b in (whole.slice(at, step) for at in range(0, max(1, whole.num_rows), step)):
                    rows.append(b.column(0))
                    yield [b.column(i + 1) for i in range(len(names))]

        for values in fn(feed()):
            columns = [rows.pop(0), *(pa.array(v, arrow.field(i + 1).type) for i, v in enumerate(values))]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return packed.mapInArrow(run, schema)
