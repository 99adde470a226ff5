"""Session setup, checkpointing and concurrent Spark actions."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

RUNTIME_DEFAULTS = {
    # Use Spark's default decimal semantics, so overflowing monetary values raise an error.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cap file listing parallelism; date-partitioned tables would otherwise use one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each sort, aggregate and hash join in a task zeroes a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_BROADCAST_BYTES = 1 << 20
_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

# Spark local property, inherited by the threads that `run_in_parallel` starts.
_CURRENT_SCRATCH_KEY = "tillworks.scratch"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName("tillworks")
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that the jobs rely on, without overriding explicit settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's broadcast join thresholds at `SMALL_BROADCAST_BYTES`.

    Spark estimates table size from compressed file sizes and the fraction of columns read, so
    millions of rows can fit under the default threshold. Each such table is collected and hashed on
    the driver, which is too expensive for a job with hundreds of joins, many of them concurrent.
    """
    original_thresholds = {
        key: spark.conf.get(key, None)
        for key in _BROADCAST_THRESHOLD_KEYS
        if _parse_byte_size(spark.conf.get(key) or "0") > SMALL_BROADCAST_BYTES
    }
    for key in original_thresholds:
        spark.conf.set(key, SMALL_BROADCAST_BYTES)
    try:
        yield
    finally:
        for key, value in original_thresholds.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting unset. It then uses Spark's own working folder,
    which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or SparkFiles.getRootDirectory())
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _CURRENT_SCRATCH_KEY
    ) or get_shared_dir(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A directory for all data staged inside a `with` block, so it can be deleted together."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "step")

    def __enter__(self) -> Self:
        sc = self._spark.sparkContext
        self._outer = sc.getLocalProperty(_CURRENT_SCRATCH_KEY)
        sc.setLocalProperty(_CURRENT_SCRATCH_KEY, self._path)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.sparkContext.setLocalProperty(_CURRENT_SCRATCH_KEY, self._outer)

    def release(self) -> None:
        """Delete the directory. DataFrames staged in it can no longer be read."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, giving the planner accurate size statistics.

    A checkpoint (see `materialize`) retains the inflated size estimate of its upstream joins. That
    prevents a small result from being broadcast in a join with a large table. In a loop, the
    estimates also compound on every iteration until they take longer to compute than the data.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with an attached observation that computes aggregates during the first action."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, *metrics), observation


def stage_and_aggregate(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Stage `rows` and compute a bounded-size aggregate in the same pass."""
    rows, observation = observe_metrics(rows, value=aggregate)
    return stage(rows), observation.get["value"]


def get_partition_count(rows: DataFrame) -> int:
    """Return the number of partitions used to read a table or checkpoint."""
    return rows.rdd.getNumPartitions()


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Rebalance a DataFrame that has too few partitions to use the available cores for parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.hint("rebalance", unique_key)
        if 2 * get_partition_count(df) < parallelism
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
