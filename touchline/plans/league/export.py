"""CSV exports of league standings, with one ``season<label>.csv`` directory per season.

Each export is written to a staging directory and renamed when complete, so a failed job leaves the
previous export in place. Nothing is deleted: replaced exports are archived under ``_superseded``.

A request queue can produce a large number of exports. They are published together as the next
numbered run under ``requested``, and ``find_requested_export`` resolves a label to its export in
the latest run that contains it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from touchline import schemas
from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint, get_shuffle_partition_count
from touchline.plans.league.ranking import order_by_points
from touchline.plans.league.serving import season_table, season_tables
from touchline.sources.filesystem import FileSystem, literal_path

# A requested label must be a sheet name, which Excel limits to 31 characters.
MAX_REQUEST_LENGTH = 31

_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InvalidLabel(ValueError):
    """Raised when a season label is blank or cannot be used in a file name."""


def label_rejection_reason(label: Column, too_long: Column | bool = False) -> Column:
    """Return ``blank`` or ``refused`` if a trimmed label is not a safe export name, else null."""
    is_unsafe = label.rlike(r"[/\\\p{Cc}]") | too_long
    return when(label.isNull() | (label == ""), "blank").when(is_unsafe, "refused")


def _encode_export_name(label: Column) -> Column:
    """Build the export name, escaping colons (invalid in Hadoop paths) as %3A and %3A as %253A."""
    escaped = regexp_replace(regexp_replace(label, "%(?=(25)*3A)", "%25"), ":", "%3A")
    return concat(lit("season"), escaped, lit(".csv")).alias("export")


class _ExportWriter:
    """Provides a staging path for one export run and publishes it by renaming."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = str(folder).rstrip("/")
        run_id = uuid.uuid4().hex
        self._files = FileSystem(spark, self._folder)
        self._superseded = f"{self._folder}/_superseded/{run_id}"
        self.draft = f"{self._folder}/_drafts/{run_id}"

    def publish_as(self, name: str) -> str:
        path = f"{self._folder}/{name}"
        if self._files.exists(path):
            if not all(entry.startswith("part-") for entry in self._files.names(path)):
                raise FileExistsError(f"{path} is not an earlier export")
            self._files.make_folder(self._superseded)
            self._files.rename(path, f"{self._superseded}/{name}")
        self._files.rename(self.draft, path)
        return path

    def publish_as_next_run(self) -> None:
        runs_folder = _get_runs_folder(self._folder)
        self._files.make_folder(runs_folder)
        run_number = 1 + max(map(int, self._files.names(runs_folder)), default=0)
        self._files.rename(self.draft, f"{runs_folder}/{run_number:08d}")


def _get_runs_folder(folder: str) -> str:
    return f"{str(folder).rstrip('/')}/requested"


def export_season(matches: DataFrame, label: str | None, folder: str) -> str:
    """Write one season's standings in rank order and return the export path.

    The label is trimmed first. A season without standings produces a header-only file.
    """
    spark = matches.sparkSession
    season = (label or "").strip()
    label_exprs = label_rejection_reason(lit(season)), _encode_export_name(lit(season))
    rejection_reason, export_name = (
        spark.range(0, 1, numPartitions=1).select(*label_exprs).first()
    )
    if rejection_reason is not None:
        raise InvalidLabel(f"season label {label!r} is {rejection_reason}")
    export_writer = _ExportWriter(spark, folder)
    standings = season_table(matches, season).orderBy(*order_by_points())
    standings.write.csv(export_writer.draft, header=True, **_CSV_DIALECT)
    return export_writer.publish_as(export_name)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using the standings schema."""
    rows = spark.read.csv(
        literal_path(path),
        schema=schemas.STANDINGS,
        header=True,
        multiLine=True,
        **_CSV_DIALECT,
    )
    # Team names are never null, so an empty CSV field represents an empty string.
    return rows.fillna({"team": ""})


def process_export_requests(
    matches: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Process a queue of export requests and return the status of each.

    Each distinct valid label gets one export. Partitioned writes avoid running a job per label.
    """
    label = btrim("season", lit(" \t\r\n"))
    rejection_reason = label_rejection_reason(
        label, too_long=length(label) > MAX_REQUEST_LENGTH
    )
    validated = requests.select(
        "request_id", label.alias("label"), rejection_reason.alias("fault")
    )
    is_valid = col("fault").isNull()
    requested_seasons = (
        validated.where(is_valid).select(col("label").alias("season")).distinct()
    )
    standings = checkpoint(season_tables(matches, requested_seasons))
    season_totals = standings.groupBy("season").agg(
        count("*").alias("n_rows"), F.sum("total_points").alias("points_total")
    )

    export_name = _encode_export_name(col("season"))
    num_partitions = get_shuffle_partition_count(standings)
    sort_cols = ["export", *order_by_points()]
    data_rows = standings.select(export_name, "*").repartitionByRange(
        num_partitions, *sort_cols
    )
    # Spark does not write empty partitions, so emit the header as a data row for empty seasons.
    header_rows = requested_seasons.join(season_totals, "season", "left_anti").select(
        export_name, *(lit(name).alias(name) for name in standings.columns)
    )
    export_writer = _ExportWriter(matches.sparkSession, folder)
    for rows, write_header in (
        (data_rows.sortWithinPartitions(*sort_cols), True),
        (header_rows.repartition(num_partitions, "export"), False),
    ):
        writer = rows.write.partitionBy("export").mode("append")
        writer.csv(export_writer.draft, header=write_header, **_CSV_DIALECT)
    export_writer.publish_as_next_run()

    results = lookup(
        validated, season_totals.withColumnRenamed("season", "label"), ["label"], "left"
    )
    export_status = when(col("n_rows").isNull(), "empty").otherwise("exported")
    return results.select(
        "request_id",
        "label",
        coalesce("fault", export_status).alias("status"),
        *(
            when(is_valid, zeroifnull(name)).alias(name)
            for name in ("n_rows", "points_total")
        ),
    )


def find_requested_export(spark: SparkSession, folder: str, label: str) -> str | None:
    """Return the path of a label's latest export from ``process_export_requests``, or None."""
    export_name = (
        spark.range(0, 1, numPartitions=1)
        .select(_encode_export_name(lit(label)))
        .first()[0]
    )
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    runs_folder = _get_runs_folder(folder)
    partition = catalog_utils.getPartitionPathString("export", export_name)
    fs = FileSystem(spark, runs_folder)
    paths = (
        f"{runs_folder}/{run}/{partition}" for run in reversed(fs.names(runs_folder))
    )
    return next(filter(fs.exists, paths), None)
