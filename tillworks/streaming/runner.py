"""Incremental file ingestion with exactly-once processing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillworks.session import ScratchDirectory, new_scratch_path
from tillworks.sources.warehouse import ProgressMarker, Warehouse


@dataclass(frozen=True)
class FeedFolder:
    """A feed's landing directory and read options. Files are read oldest first."""

    path: str
    format: str = "parquet"
    files_per_batch: int = 1000
    options: Mapping[str, str] = field(default_factory=dict)


def ingest_new_files(
    warehouse: Warehouse,
    stream_name: str,
    feed: FeedFolder,
    schema: str,
    merge_batch: Callable[[DataFrame], None],
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass all of the stream's unprocessed files to `merge_batch` in micro-batches, then stop.

    `aggregate` optionally applies a stateful aggregation by key. Spark keeps the groups in its state
    store, and `merge_batch` receives only the groups a batch updated, with their cumulative values.

    Spark replays a batch if the job stopped before checkpointing it. The batch ID is published
    atomically with whatever `merge_batch` commits, so replayed batches are detected and skipped.
    """
    spark = warehouse.spark
    marker_name = f"stream {stream_name}"

    def merge_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if aggregate:
            # The state store is only updated when a batch is evaluated, so evaluate replays too.
            batch_df.write.parquet(batch_path := new_scratch_path(spark, "batch"))
            batch_df = spark.read.schema(batch_df.schema).parquet(batch_path)
        last_batch_id = warehouse.mark(marker_name)
        if last_batch_id is None or batch_id > last_batch_id:
            with warehouse.together():
                merge_batch(batch_df)
                warehouse.commit({marker_name: ProgressMarker(batch_id)})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(spark) as scratch:
            merge_idempotently(batch_df, batch_id)
        scratch.release()

    stream_df = spark.readStream.load(
        feed.path,
        feed.format,
        schema,
        maxFilesPerTrigger=feed.files_per_batch,
        **feed.options,
    )
    query = (
        (aggregate(stream_df) if aggregate else stream_df)
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start(
            outputMode="update",
            checkpointLocation=f"{warehouse.root}/_streams/{stream_name}",
        )
    )
    query.awaitTermination()
