"""A directory of Parquet tables with atomic multi-table transactions.

Writers only add files. A transaction commits by publishing the next numbered manifest, a small
JSON file listing the entries (``pieces``) of each partition of each table: whole write directories,
or individual files in them. If a job fails midway, readers still see the previous snapshot, and a
transaction rewrites only the entries it touches. A single writer is assumed; a stale writer fails
on commit.

    <root>/_manifests/00000007.json
    <root>/matches/write=<id>/season_year=2023/match_year=2024/part-....parquet
"""

from __future__ import annotations

import itertools
import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    concat_ws,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.operators.lineage import (
    ROWS_PER_TASK,
    new_workspace_path,
    partition_count_for_rows,
)
from touchline.operators.merge import generate_id
from touchline.sources.filesystem import FileSystem, literal_path

logger = logging.getLogger(__name__)

# Maps partitions to manifest entries, each ``write=<id>`` or ``write=<id>/<file name>``.
PartitionPaths = Mapping[str, Collection[str]]
# Empty placeholder write that lets Spark SQL infer the schema of a table with no other files.
EMPTY_WRITE = "write=empty"
# The directory name that Spark uses for a null partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and physical layout.

    ``partitions`` maps partition columns to expressions with simple, low-cardinality, non-null
    values, such as years. ``cluster_by`` clusters rows within a partition to speed up lookups.
    With ``has_ids``, rows written with a null ``id`` get a surrogate key the table has never used.
    ``catalogue`` is an index table with the same partitioning, paired with the function that
    derives its rows from each write.
    """

    name: str
    schema: str
    partitions: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    has_ids: bool = False
    catalogue: tuple[Table, Callable[[DataFrame], DataFrame]] | None = None

    @cached_property
    def types(self) -> StructType:
        """The declared schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return self.types.fieldNames()

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """How many of the ``rows`` belong in each partition, such as ``season_year=2023``."""
        segments = [
            concat(lit(f"{name}="), expr_fn())
            for name, expr_fn in self.partitions.items()
        ]
        return dict(df.groupBy(concat_ws("/", *segments)).count().collect())

    def with_folder_columns(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema and append the partition columns."""
        typed_df = df.select(*self.columns).to(self.types)
        return typed_df.select(
            "*", *(expr_fn().alias(name) for name, expr_fn in self.partitions.items())
        )

    def dealt_out(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Repartition rows evenly so that each task covers a narrow range of the table layout.

        Clustering requires a sampling pass. The row hash is the last range key, so that a skewed
        key can span many files. If ``num_tasks`` is omitted, the session configuration decides it.
        """
        df = self.with_folder_columns(df)
        num_tasks_args = [num_tasks] if num_tasks else []
        if not self.cluster_by:
            return df.hint("rebalance", *num_tasks_args, *self.partitions)
        row_hash = xxhash64(*self.columns)
        return df.repartitionByRange(
            *num_tasks_args, *self.partitions, *self.cluster_by, row_hash
        )


class Warehouse:
    """The tables under ``root``. A table that was never written reads as empty.

    Threads writing through one instance must hold the ``writer_turn`` lock from ``begin`` to
    ``publish``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.manifests = f"{self.root}/_manifests"
        self.writer_turn = threading.Lock()
        self._seen_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the session's shared workspace directory."""
        return cls(spark, new_workspace_path(spark, purpose))

    def version(self) -> int:
        """Return the latest version, which equals the number of committed transactions."""
        version, step = self._seen_version, 1
        while step:
            if self.files.exists(f"{self.manifests}/{_manifest_name(version + step)}"):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version

    def begin(self) -> Transaction:
        """Start a transaction from the latest committed snapshot."""
        return Transaction(self)

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read a table's committed rows; ``where`` may also filter on partition columns."""
        return self.begin().read(table, where=where)

    def expose(self, *tables: Table) -> None:
        """Register tables as temp views, all pinned to the current committed version."""
        snapshot = self.begin()
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded or abandoned write directories, which can be vacuumed when idle."""
        active_write_dirs = {EMPTY_WRITE}.union(
            *map(writes_of, self.begin().folders(table).values())
        )
        table_dir = f"{self.root}/{table.name}"
        return [
            f"{table_dir}/{write_dir}"
            for write_dir in self.files.names(table_dir)
            if write_dir not in active_write_dirs
        ]


class Transaction:
    """Writes to any number of tables, visible to other readers only after ``publish``.

    ``marks`` holds small metadata values, such as stream offsets, committed along with the tables.
    ``version`` is the version number that the transaction will commit as.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.version = warehouse.version() + 1
        self._manifest = {"tables": {}, "last_ids": {}, "marks": {}}
        if self.version > 1:
            path = f"{warehouse.manifests}/{_manifest_name(self.version - 1)}"
            self._manifest = json.loads(warehouse.files.read_text(path))
        self.marks: dict = self._manifest["marks"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return table.name in self._manifest["tables"]

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the manifest entries of each partition of the table, oldest first."""
        return self._manifest["tables"].get(table.name, {})

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's ids, which is at least 0."""
        return self._manifest["last_ids"].get(table.name, 0)

    def reserve_ids(self, table: Table, max_id: int | None) -> None:
        """Reserve ids up to ``max_id`` so that they are never generated for new rows."""
        self._manifest["last_ids"][table.name] = max(max_id or 0, self.last_id(table))

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table, or the given partitions, including this transaction's own writes."""
        return self.read_pieces(table, self._pieces_of(table, partitions), where)

    def read_pieces(
        self, table: Table, pieces: PartitionPaths, where: Column | None = None
    ) -> DataFrame:
        """Read the rows in the given manifest entries of a table."""
        if not any(pieces.values()):
            return self.warehouse.spark.createDataFrame([], table.schema).limit(0)
        df = self._scan(table, pieces)
        return (df if where is None else df.where(where)).select(*table.columns)

    def read_located(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read partitions with the source file columns that ``collect_source_files`` needs."""
        if not (pieces := self._pieces_of(table, partitions)):
            placeholder_cols = dict.fromkeys(("_folder", "_file"), lit(""))
            return self.read_pieces(table, pieces).withColumns(placeholder_cols)
        partition_path = concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in table.partitions)
        )
        file_path = concat(lit("write="), "write", lit("/"), "_metadata.file_name")
        with_paths_df = self._scan(table, pieces).withColumns(
            {"_folder": partition_path, "_file": file_path}
        )
        return with_paths_df.select(*table.columns, "_folder", "_file")

    def files_with(
        self,
        table: Table,
        partitions: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> PartitionPaths:
        """Return the files in the given partitions that contain a row passing ``filter_fn``."""
        if not self._pieces_of(table, partitions):
            return {}
        return collect_source_files(filter_fn(self.read_located(table, partitions)))

    def size(self, table: Table, partition: str, entry: str) -> int:
        """Return the size in bytes of one manifest entry."""
        return self.warehouse.files.size(self._path(table, partition, entry))

    def append(
        self, table: Table, df: DataFrame, *, shuffle: bool = False
    ) -> PartitionPaths:
        """Append rows to a table and return the new manifest entries.

        Without ``shuffle``, each task writes a file to every partition that it has rows for.
        """
        df = table.dealt_out(df) if shuffle else table.with_folder_columns(df)
        return self._write(table, df, _generate_write_dir_name(), sort=shuffle)

    def append_bulk(self, table: Table, df: DataFrame) -> PartitionPaths:
        """Append a DataFrame of any size that is cheap to count and re-read, such as a table scan.

        Each write task sorts all its rows, and a split of well-compressed files holds millions.
        The number of tasks is therefore derived from the row count.
        """
        num_tasks = partition_count_for_rows(self.warehouse.spark, df.count())
        return self._write(
            table, table.dealt_out(df, num_tasks), _generate_write_dir_name(), sort=True
        )

    def append_annotated(
        self, table: Table, df: DataFrame, condition: Column
    ) -> DataFrame:
        """Append the rows that match ``condition``, and return all of ``df`` read back from disk.

        The other rows and columns are stored in the same write directory, hidden from readers of
        the table. This avoids materializing a second copy of rows that are expensive to compute.
        """
        partition_cols = {
            name: when(condition, expr_fn())
            for name, expr_fn in table.partitions.items()
        }
        self._write(
            table,
            df.withColumns(partition_cols),
            write_dir := _generate_write_dir_name(),
            sort=False,
        )
        reader = self.warehouse.spark.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(literal_path(self._path(table, "", write_dir)))

    def retire(self, table: Table, pieces: PartitionPaths) -> None:
        """Remove entries from the manifest. Their files remain for readers of earlier versions."""
        for partition, removed in pieces.items():
            remaining = []
            dirs_to_expand = writes_of(removed) - set(removed)
            for entry in self.folders(table).pop(partition):
                if entry in dirs_to_expand:
                    file_names = self.warehouse.files.names(
                        self._path(table, partition, entry)
                    )
                    remaining += [f"{entry}/{name}" for name in file_names]
                else:
                    remaining.append(entry)
            if remaining := list(
                itertools.filterfalse(set(removed).__contains__, remaining)
            ):
                self.folders(table)[partition] = remaining

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite a table, or the given partitions, with ``df``."""
        for target_table in (table, *(table.catalogue or ())[:1]):
            self.retire(target_table, self._pieces_of(target_table, partitions))
        self.append(table, df, shuffle=True)

    def amend(
        self,
        table: Table,
        pieces: PartitionPaths,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
    ) -> None:
        """Rewrite entries, dropping rows equal to one in ``deletes_df`` and adding ``inserts_df``.

        The shuffle that clusters the new files also co-locates each row with its delete marker, so
        retained rows are shuffled only once. Both DataFrames are re-read, so materialize them.
        """
        source_dfs = self.read_pieces(table, pieces), deletes_df, inserts_df
        existing_df, tagged_deletes_df, tagged_inserts_df = (
            table.with_folder_columns(df).withColumn("_sign", lit(sign))
            for df, sign in zip(source_dfs, (0, -1, 1))
        )
        changes_df = tagged_deletes_df.union(tagged_inserts_df)
        if pieces:
            # Range partitioning resamples any input partition that is far above the mean size.
            # Many small partitions of changes would trigger that for the existing files.
            changes_df = changes_df.coalesce(changes_df.count() // ROWS_PER_TASK + 1)
        range_cols = list(
            dict.fromkeys((*table.partitions, *table.cluster_by, *table.columns))
        )
        merged_df = (
            existing_df.union(changes_df)
            .repartitionByRange(*range_cols)
            .withColumn("_least", F.min("_sign").over(Window.partitionBy(*range_cols)))
            .where("_sign > 0 OR _least = 0")
        )
        self._write(
            table,
            merged_df.drop("_sign", "_least"),
            _generate_write_dir_name(),
            sort=True,
        )
        self.retire(table, pieces)

    def publish(self) -> None:
        """Commit the transaction, making all of its writes visible atomically."""
        name = _manifest_name(self.version)
        self.warehouse.files.create_text(
            self.warehouse.manifests, name, json.dumps(self._manifest)
        )
        logger.info("published %s in %s", name, self.warehouse.root)

    def _pieces_of(
        self, table: Table, partitions: Collection[str] | None
    ) -> PartitionPaths:
        partition_entries = self.folders(table).items()
        return {
            name: entries
            for name, entries in partition_entries
            if partitions is None or name in partitions
        }

    def _path(self, table: Table, partition: str, entry: str) -> str:
        write_dir, _, file_name = entry.partition("/")
        return "/".join(
            filter(
                None, (self.warehouse.root, table.name, write_dir, partition, file_name)
            )
        )

    def _scan(self, table: Table, pieces: PartitionPaths) -> DataFrame:
        paths = (
            self._path(table, name, entry)
            for name, entries in pieces.items()
            for entry in entries
        )
        reader = self.warehouse.spark.read.schema(table.schema)
        reader = reader.option("basePath", self._path(table, "", ""))
        return reader.parquet(*map(literal_path, paths))

    def _write(
        self, table: Table, df: DataFrame, write_dir: str, *, sort: bool
    ) -> PartitionPaths:
        path = self._path(table, "", write_dir)
        observation = Observation()
        if table.has_ids:
            df = df.withColumn(
                "id", coalesce("id", generate_id(after=self.last_id(table)))
            )
            df = df.observe(observation, F.max("id").alias("last_id"))
        if sort and table.cluster_by:
            df = df.sortWithinPartitions(*table.partitions, *table.cluster_by)
        df.write.partitionBy(*table.partitions).parquet(path)

        pieces = {
            name: [write_dir]
            for name in self._partitions_in(path, len(table.partitions))
        }
        if table.has_ids and pieces:
            self.reserve_ids(table, observation.get["last_id"])
        partition_entries = self._manifest["tables"].setdefault(table.name, {})
        for partition in pieces:
            partition_entries.setdefault(partition, []).append(write_dir)
        if table.catalogue and pieces:
            index_table, summarise = table.catalogue
            self.append(index_table, summarise(self.read_pieces(table, pieces)))
        return pieces

    def _partitions_in(self, path: str, depth: int) -> list[str]:
        partitions: list[tuple[str, ...]] = [()]
        for _ in range(depth):
            partitions = [
                (*segments, name)
                for segments in partitions
                for name in self.warehouse.files.names("/".join((path, *segments)))
                if not name.endswith(_DEFAULT_PARTITION)
            ]
        return ["/".join(segments) for segments in partitions]


def collect_source_files(df: DataFrame) -> PartitionPaths:
    """Return the source files, by partition, of rows from ``Transaction.read_located``."""
    return dict(df.groupBy("_folder").agg(collect_set("_file")).collect())


def writes_of(pieces: Collection[str]) -> set[str]:
    """Return the write directories that the given manifest entries belong to."""
    return {entry.partition("/")[0] for entry in pieces}


def _generate_write_dir_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def parse_partition_periods(partition: str) -> list[int]:
    """The numbers in a partition's name, such as 2023 in ``season_year=2023``."""
    return [int(segment.partition("=")[2]) for segment in partition.split("/")]


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"
