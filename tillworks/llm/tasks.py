"""Helpers for running NumPy code over text columns in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.session import stage

# Intermediate arrays take tens of bytes per byte of text, so batches are processed in chunks.
CHUNK_BYTES = 2 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Divide `texts` into consecutive slices of about `chunk_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], fields: str
) -> Callable[[str | Column], Column]:
    """Build a struct-returning Arrow UDF from a function mapping text chunks to named arrays."""

    @arrow_udf(fields)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in chunk_slices(texts))
        return pa.concat_arrays(
            [pa.record_batch(dict(r)).to_struct_array() for r in results]
        )

    return lambda column: apply_in_chunks(sanitize_text(column))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Mapping]],
    fields: str,
    carried: Sequence[str],
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches.

    `func` must yield named arrays for both the `carried` input columns and the new `fields`.
    """
    schema = StructType(
        [*(df.schema[name] for name in carried), *StructType.fromDDL(fields)]
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch(
                [to_array(result[f.name], f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


def stage_and_cleanup_shuffle(df: DataFrame) -> DataFrame:
    """Run `stage` and have Spark delete the upstream shuffle files once the write completes.

    Otherwise they accumulate with those of later steps until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast with its closure, so it must capture only fixed-size data, such as a
    vocabulary or a model.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get
