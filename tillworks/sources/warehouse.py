"""Plain Parquet tables with atomic multi-table commits.

A job writes new directories, then publishes a small JSON commit marker listing each table's current
directories, so a job that fails before publishing has no visible effect. The listed directories
contain exactly the table's rows and can be opened by any Parquet reader. Updates rewrite only the
affected partitions. Files are never deleted, and a warehouse supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from tillworks.functions.dates import Dates, is_on_dates
from tillworks.session import (
    run_in_parallel,
    observe_metrics,
    apply_runtime_defaults,
    new_scratch_path,
    stage_and_aggregate,
)
from tillworks.sources.files import TextFileStore
from tillworks.sources.partitions import (
    YEAR_PARTITION_COLUMNS,
    DATE_PARTITION_COLUMNS,
    merged,
    get_partition_for_date,
    get_partition_expr,
    repartition_for_write,
)
from tillworks.sources.schemas import DECLARED_TABLES, INPUT_TABLES, conform_to_schema
from tillworks.sources.tables import get_table_path

# The partition values to select from a table; None selects all partitions.
Partitions = Collection[str | None] | None


@dataclass(frozen=True)
class TableChange:
    """A pending table write: the new rows and which existing rows they replace."""

    rows: DataFrame
    replaces_all: bool = False
    keys: tuple[str, ...] = ()
    dates: Dates = ()
    in_id_order: bool = False
    replaces_unpartitioned: bool = False


class ProgressMarker(int):
    """A job's progress checkpoint, committed like a table under a name chosen by the job."""


# Callables are evaluated lazily, in parallel with the writes to the other tables.
ChangeSet = dict[str, TableChange | Callable[[], TableChange] | ProgressMarker]


def replace(df: DataFrame) -> TableChange:
    """Build a change that overwrites the entire table."""
    return TableChange(df, replaces_all=True)


def append(df: DataFrame, in_id_order: bool = False) -> TableChange:
    """Build a change that appends rows. `in_id_order` skips the shuffle for rows sorted by ID."""
    return TableChange(df, in_id_order=in_id_order)


def upsert(df: DataFrame, *keys: str) -> TableChange:
    """Build a change that replaces existing rows with matching keys and inserts the rest."""
    return TableChange(df, keys=keys)


def overwrite_dates(df: DataFrame, dates: Dates) -> TableChange:
    """Build a change that overwrites `dates` in a date-partitioned table.

    Any of these dates that has no rows in `df` ends up empty.
    """
    return (
        replace(df)
        if dates is None
        else TableChange(df if dates else df.limit(0), dates=dates)
    )


def overwrite_unpartitioned(df: DataFrame) -> TableChange:
    """Build a change that overwrites a table's unpartitioned data, such as its original input."""
    return TableChange(df, replaces_unpartitioned=True)


class _TablePart(NamedTuple):
    """A table's data directory. If `partition` is None, it may contain rows of any partition."""

    path: str
    partition: str | None
    commit: int


class _AppliedChange(NamedTuple):
    """A write result: the table's commit marker entry, row count and a getter for changed rows."""

    table: dict
    count: int
    rows: Callable[[], DataFrame]


class CommitResult(Mapping[str, DataFrame]):
    """A mapping of each committed table to its changed rows, with written row counts in `counts`."""

    def __init__(self, applied_changes: Mapping[str, _AppliedChange]):
        self._applied = applied_changes
        self.counts = {name: change.count for name, change in applied_changes.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._applied[name].rows()

    def __iter__(self) -> Iterator[str]:
        return iter(self._applied)

    def __len__(self) -> int:
        return len(self._applied)


class Warehouse:
    """A collection of Parquet tables stored under `root`.

    A new warehouse is seeded from the input tables in `source`, which are read in place and never
    modified. Without a source, every table starts empty.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = apply_runtime_defaults(spark)
        self.root = root
        self._markers = TextFileStore(spark, f"{root}/_commits")
        self._holding_back = False
        # Data directories are immutable, so scans are cached to avoid repeated file listing.
        self._scan = lru_cache(maxsize=256)(partial(_scan, spark))
        if latest_marker := next(self._markers.names("*.json"), None):
            self._state = json.loads(self._markers.read(latest_marker))
        else:
            self._state = {
                "marker": 0,
                "commits": 0,
                "marks": {},
                "tables": _discover_input_tables(spark, source),
            }

    @classmethod
    def scratch(cls, spark: SparkSession, source: str | None = None) -> "Warehouse":
        """Create a warehouse in the session's shared scratch directory for trial and ad hoc runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"), source)

    @property
    def commits(self) -> int:
        """The number of commits so far. Pass it to `read` as `after` for incremental reads."""
        return self._state["commits"]

    def has(self, name: str) -> bool:
        """Return whether the table was provided as input or has been written."""
        return name in self._state["tables"]

    def mark(self, name: str) -> int | None:
        """Return the last `ProgressMarker` committed under `name`, if any."""
        return self._state["marks"].get(name)

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up the table, for external readers."""
        return [part.path for part in self._parts(name)]

    def partitions(self, name: str, after: int | None = None) -> set[str | None]:
        """Return a table's partition values, optionally only those written `after` a commit.

        A None value denotes unpartitioned data, which may contain rows of any partition.
        """
        return {part.partition for part in self._parts(name, after)}

    def last_id(self, *names: str) -> int:
        """Return the maximum ID in the first column of the given tables, or 0 if there is none.

        Writes record this value in the table metadata, so only input tables need a one-time scan.
        """
        metadata_by_table = {
            name: self._state["tables"][name] for name in names if self.has(name)
        }
        for name, metadata in metadata_by_table.items():
            if "last_id" not in metadata:
                df = self.read(name)
                metadata["last_id"] = df.agg(F.max(df[0])).first()[0]
        return (
            _max_or_none(
                *(metadata["last_id"] for metadata in metadata_by_table.values())
            )
            or 0
        )

    def read(
        self,
        name: str,
        dates: Dates = None,
        after: int | None = None,
        partitions: Partitions = None,
    ) -> DataFrame:
        """Read the latest table snapshot, optionally only `dates` or data written `after` a commit.

        Pass `partitions` to prune directories that cannot contain rows of those partitions.
        """
        schema = self._schema(name)
        if schema is None:
            raise KeyError(f"Table {name} has not been written yet")
        parts = _prune_parts(self._parts(name, after), partitions)
        if dates is None:
            return self._scan(schema, *parts)
        parts = _prune_parts(
            parts, {get_partition_for_date(name, day) for day in dates}
        )
        return self._scan(schema, *parts).where(
            is_on_dates(DATE_PARTITION_COLUMNS[name], dates)
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables and return them in the order given."""
        return [self.read(name) for name in names]

    def commit(self, changes: ChangeSet) -> CommitResult:
        """Apply changes to multiple tables atomically."""
        progress_markers = {
            name: value
            for name, value in changes.items()
            if isinstance(value, ProgressMarker)
        }
        write_tasks = {
            n: partial(self._apply, n, changes[n])
            for n in changes
            if n not in progress_markers
        }
        applied = dict(
            zip(write_tasks, run_in_parallel(self.spark, *write_tasks.values()))
        )
        state = self._state | {
            "commits": self.commits + 1,
            "marks": self._state["marks"] | progress_markers,
            "tables": self._state["tables"]
            | {name: applied[name].table for name in applied},
        }
        self._state = state if self._holding_back else self._published(state)
        return CommitResult(applied)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Run the block as a transaction: publish one marker for all commits, or roll back on error."""
        if self._holding_back:
            raise RuntimeError("Commits are already being held back")
        previous_state, self._holding_back = self._state, True
        try:
            yield
            self._state = self._published(self._state)
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._holding_back = False

    def _published(self, state: dict) -> dict:
        state = state | {"marker": state["marker"] + 1}
        self._markers.publish(f"{state['marker']:012d}.json", json.dumps(state))
        return state

    def _schema(self, name: str) -> str | None:
        return DECLARED_TABLES.get(name) or self._state["tables"].get(name, {}).get(
            "schema"
        )

    def _parts(self, name: str, after: int | None = None) -> list[_TablePart]:
        parts = (
            _TablePart(*part)
            for part in self._state["tables"].get(name, {}).get("parts", [])
        )
        return [part for part in parts if after is None or part.commit > after]

    def _apply(
        self, name: str, change: TableChange | Callable[[], TableChange]
    ) -> _AppliedChange:
        """Write the new rows and the retained rows of the affected partitions in a single job."""
        change = change() if callable(change) else change
        schema = (
            DECLARED_TABLES.get(name) if change.replaces_all else self._schema(name)
        )
        df = conform_to_schema(change.rows, schema) if schema else change.rows
        schema = schema or ", ".join(
            f"`{column}` {dtype}" for column, dtype in df.dtypes
        )
        scan = partial(self._scan, schema)

        existing_parts, affected_parts, is_new = (
            [] if change.replaces_all else self._parts(name),
            [],
            lit(True),
        )
        if change.keys and existing_parts:
            affected_parts = existing_parts
            if len({part.partition for part in existing_parts} - {None}) > 1:
                df, partitions = stage_and_aggregate(
                    df, collect_set(get_partition_expr(name))
                )
                affected_parts = _prune_parts(existing_parts, partitions)
            output_df = merged(name, scan(*affected_parts), df, change.keys)
        elif change.dates:
            partitions = {get_partition_for_date(name, day) for day in change.dates}
            affected_parts = _prune_parts(existing_parts, partitions)
            is_new = is_on_dates(DATE_PARTITION_COLUMNS[name], change.dates)
            df = df.where(is_new)
            if name in YEAR_PARTITION_COLUMNS:
                df = df.union(scan(*affected_parts).where(~is_new))
            output_df = repartition_for_write(
                name, df, as_they_are=len(partitions) == 1
            )
        else:
            if change.replaces_unpartitioned:
                affected_parts = _prune_parts(existing_parts, [None])
            output_df = repartition_for_write(name, df, as_they_are=change.in_id_order)

        new_parts, row_count, last_id = self._write(name, output_df)
        retained_parts = {*existing_parts} - {*affected_parts}
        previous_metadata = self._state["tables"].get(name)
        metadata = {"schema": schema, "parts": sorted({*retained_parts, *new_parts})}
        if not retained_parts or "last_id" in previous_metadata:
            metadata["last_id"] = (
                _max_or_none(last_id, previous_metadata["last_id"])
                if retained_parts
                else last_id
            )
        return _AppliedChange(
            metadata,
            row_count,
            lambda: df if change.keys else scan(*new_parts).where(is_new),
        )

    def _write(
        self, name: str, df: DataFrame
    ) -> tuple[list[_TablePart], int, int | None]:
        """Write `df` as Parquet and return the new table parts, row count and maximum ID."""
        commit = self.commits + 1
        path = f"{self.root}/{name}/{commit:09d}-{uuid.uuid4().hex}"
        metric_exprs = {"count": F.count("*")}
        partition_by = None
        if df.dtypes[0][1] == "bigint":
            metric_exprs["last_id"] = F.max(df[0])
        if get_partition_expr(name) is not None:
            metric_exprs["partitions"], partition_by = (
                collect_set("partition"),
                "partition",
            )
        df, observation = observe_metrics(df, **metric_exprs)
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        metrics = observation.get
        parts = [
            _TablePart(f"{path}/partition={p}", p, commit)
            for p in metrics.get("partitions", ())
        ]
        return (
            parts if partition_by else [_TablePart(path, None, commit)],
            metrics["count"],
            metrics.get("last_id"),
        )


def _scan(spark: SparkSession, schema: str, *parts: _TablePart) -> DataFrame:
    if not parts:
        return conform_to_schema(spark.range(0).limit(0), schema)
    return spark.read.schema(schema).parquet(*(part.path for part in parts))


def _prune_parts(
    parts: Iterable[_TablePart], partitions: Partitions
) -> list[_TablePart]:
    """Return the parts that may contain rows of any of the given partitions."""
    if partitions is None:
        return list(parts)
    selected_partitions = {None, *partitions} if partitions else set()
    return [part for part in parts if part.partition in selected_partitions]


def _max_or_none(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def _discover_input_tables(spark: SparkSession, source: str | None) -> dict:
    if source is None:
        return {}
    file_names = set(TextFileStore(spark, source).names("*.parquet"))
    if not file_names:
        raise FileNotFoundError(f"{source} holds no input tables")
    return {
        name: {
            "schema": schema,
            "parts": [_TablePart(get_table_path(source, name), None, 0)],
        }
        for name, schema in INPUT_TABLES.items()
        if f"{name}.parquet" in file_names
    }
