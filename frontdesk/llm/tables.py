"""Reading text tables, and running Python over their rows in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROWS_AT_ONCE = 500
#: Rows are also sent on once their texts and bytes take so much.
BYTES_AT_ONCE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred at a time, or fewer where they are large."""
    for batch in batches:
        step = min(max(batch.num_rows * BYTES_AT_ONCE // max(batch.nbytes, 1), 1), ROWS_AT_ONCE)
        for start in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, step).columns))


def in_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Lists of consecutive rows, bounded in number and, but for one row too many, in bytes."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(chunk) == ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_rows(frame: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a generator of row tuples to every partition, sending results on in chunks of bounded size."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        for chunk in in_chunks(rows(python_rows(batches))):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                              zip(zip(*chunk), arrow)], schema=arrow)

    return frame.mapInArrow(run, fields)
