"""Core warehouse tables, each partitioned and clustered for its read patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, when

from touchline import schemas
from touchline.functions.football import season_year
from touchline.functions.instants import to_utc_date
from touchline.sources.warehouse import Table

# Partition value for rows with no year or date.
UNKNOWN_PERIOD = -1


def season_year_folder(label: Column | None = None) -> Column:
    """Return a season's year partition value. One partition per season would be too granular."""
    return coalesce(season_year(label), lit(UNKNOWN_PERIOD))


def year_partition(date_col: Column) -> Column:
    """Return the year partition value for a date."""
    return coalesce(F.year(date_col), lit(UNKNOWN_PERIOD))


def month_partition(date_col: Column) -> Column:
    """Return the month partition value for a date, such as 202403."""
    return coalesce(F.year(date_col) * 100 + month(date_col), lit(UNKNOWN_PERIOD))


def model_group() -> Column:
    """Return a lake row's model if refreshes read that model, otherwise OTHER."""
    model = col("model")
    return when(model.isin(schemas.LEAGUE, schemas.INVEST), model).otherwise("OTHER")


SEASON_YEAR_PARTITIONING = {"season_year": season_year_folder}
MATCH_MONTH_PARTITIONING = {"match_month": lambda: month_partition(col("match_date"))}
_MODEL_LOAD_YEAR_PARTITIONING = {
    "model_group": model_group,
    "load_year": lambda: year_partition(to_utc_date(col("timestamp_inserted"))),
}


def batch_parts(lake: DataFrame) -> DataFrame:
    """Return the latest load time and document count for each batch and load year."""
    year = _MODEL_LOAD_YEAR_PARTITIONING["load_year"]().alias("year")
    return lake.groupBy("model", "id_file", year).agg(
        F.max("timestamp_inserted").alias("timestamp_inserted"),
        count("*").alias("n_documents"),
    )


# Index of each batch's lake partitions, so that one batch can be read without a full scan.
LAKE_BATCHES = Table(
    "lake_batches",
    "model string, id_file string, year int, timestamp_inserted timestamp, n_documents bigint",
    _MODEL_LOAD_YEAR_PARTITIONING,
)

# The same index for a lake stored outside the warehouse.
EXTERNAL_BATCHES = Table("external_batches", LAKE_BATCHES.schema)

LAKE = Table(
    "lake",
    schemas.LAKE_DOCS,
    _MODEL_LOAD_YEAR_PARTITIONING,
    cluster_by=("timestamp_inserted", "id_file", "id"),
    has_ids=True,
    catalogue=(LAKE_BATCHES, batch_parts),
)

MATCHES = Table(
    "matches",
    f"{schemas.LEAGUE_MATCHES}, winner string",
    partitions={
        **SEASON_YEAR_PARTITIONING,
        "match_year": lambda: year_partition(col("match_date")),
    },
    cluster_by=("season", "match_date"),
    has_ids=True,
)

OFFERS = Table("offers", schemas.TEAM_OFFERS, has_ids=True)

STANDINGS = Table(
    "standings",
    schemas.STANDINGS,
    partitions=SEASON_YEAR_PARTITIONING,
    cluster_by=("season", "team"),
)

# Ingestion log with one row per delivered file: its batch, or the reason nothing was loaded.
# For unreadable files, `cause` holds the decoding error.
DELIVERIES = Table(
    "deliveries",
    "model string, file_id bigint, file_path string, modified_at timestamp, id_file string, "
    "loaded_at timestamp, problem string, cause string, n_documents bigint",
)

# One row each time a batch was rejected instead of being loaded into the typed tables.
REJECTED_BATCHES = Table(
    "refused_batches",
    "model string, id_file string, loaded_at timestamp, n_documents bigint, n_malformed bigint, "
    "n_repeated_keys bigint",
)

# Withdrawn batches, which all later refreshes and rebuilds skip.
WITHDRAWN_BATCHES = Table("withdrawn_batches", "model string, id_file string")
