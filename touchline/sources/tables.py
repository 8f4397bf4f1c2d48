"""Readers for input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.operators.lineage import repartition_if_few_splits
from touchline.sources.filesystem import FileSystem

SCHEMAS = {
    "workbook_files": schemas.WORKBOOK_FILES,
    "offer_files": schemas.OFFER_FILES,
    "sheet_rows": schemas.SHEET_ROWS,
    "lake_docs": schemas.LAKE_DOCS,
    "league_matches": schemas.LEAGUE_MATCHES,
    "team_offers": schemas.TEAM_OFFERS,
    "season_requests": schemas.SEASON_REQUESTS,
}

# Limit each micro-batch to about one input split per core, regardless of the backlog.
BYTES_PER_CORE_AND_TRIGGER = 128 * 1024 * 1024
# By default, a file stream silently skips files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_typed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``league_matches`` and ``team_offers`` tables."""
    return read_table(spark, data_dir, "league_matches"), read_table(
        spark, data_dir, "team_offers"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it has few splits so that parsing uses all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_if_few_splits(df, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_trigger is None:
        max_bytes = BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(data_dir, name)
    if FileSystem(spark, path).is_file(path):
        # The streaming file source only accepts directories and globs, so use a single-file glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
