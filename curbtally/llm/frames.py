"""Reading documents, cutting lineage and running Arrow code over them in small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.session import fresh_path

#: Characters that end a word, in a Java regular expression class.
BREAKS = "\\x20\\x09-\\x0D"
#: Text that Python code of a task holds at a time; a single longer text is taken alone.
PART_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` as a table in the shared checkpoint folder, so that lost executors never repeat the work before it."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """`df` as a side of a join that moves both sides between tasks and sends none through the driver.

    Spark guesses sizes from files. It doesn't see how many rows `explode` or Arrow code makes of one, so it
    may broadcast a table that is far larger than the limit.
    """
    return df.hint("merge")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that `df` doesn't have yet, in any case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def word_count(text: Column) -> Column:
    """Words of a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BREAKS}]++")), F.lit(0)).cast("long")


def parts_of(batches: Iterator[pa.RecordBatch], sized: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into runs of rows whose texts (or lists) have about `part_bytes` bytes (or items)."""
    for batch in batches:
        column = batch.column(sized)
        lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        sizes = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            done = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, done + part_bytes, side="right")))
            yield batch.slice(row, end - row)
            row = end


def with_arrow_columns(
    df: DataFrame, sized: str, columns: dict[str, T.DataType], function: Callable[[pa.RecordBatch], dict[str, pa.Array]]
) -> DataFrame:
    """`df` with new columns that `function` makes from each run of rows; no row moves or meets another task's."""
    schema = T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in columns.items())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, sized):
            made = function(part)
            yield pa.RecordBatch.from_arrays([*part.columns, *(made[name] for name in columns)], names=[*part.schema.names, *columns])

    return df.mapInArrow(add, schema)
