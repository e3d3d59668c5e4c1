"""Shared plumbing: tables of a folder, stored intermediates, Arrow mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadastral.session import scratch_path

_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
          "boolean": pa.bool_(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()),
          "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary())}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared scratch folder and read it back.

    Cuts the lineage and gives later plans exact sizes, so Spark itself can
    tell which side of a join is small.  The files survive lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
             rows: int = 256, size: int = 32 << 20) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows and ``size`` bytes on the executors.

    ``function`` takes a record batch and returns a dict of equally long
    columns that match ``schema`` (``"name type, name type"``).  Small slices
    keep the memory of a worker bounded by a few texts, not by a partition.  Only
    a single row may be larger than ``size``."""
    fields = [part.strip().split(" ", 1) for part in schema.split(", ")]
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, rows)
                while part.num_rows > 1 and part.nbytes > size:
                    part = part.slice(0, part.num_rows // 2)
                start += part.num_rows
                columns = function(part)
                out = pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in arrow], schema=arrow)
                if out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
