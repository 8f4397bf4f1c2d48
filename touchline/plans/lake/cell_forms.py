"""Profiles of each cleaning rule's output per distinct cell, for checking rules on real input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode

from touchline.functions import cells
from touchline.functions.folding import fold_ascii
from touchline.plans.lake.parsing import (
    MATCH_HEADERS,
    OFFER_HEADERS,
    extract_document_cells,
)
from touchline.schemas import INVEST, LEAGUE


def _count_distinct_cells(df: DataFrame) -> DataFrame:
    """Return each distinct non-null ``cell`` across all columns, with its count ``n_cells``."""
    stacked = df.select(explode(array(*df.columns)).alias("cell")).dropna()
    return stacked.groupBy("cell").agg(count("*").alias("n_cells"))


def _count_lake_cells(lake: DataFrame, model: str, *columns: str) -> DataFrame:
    headers = {name: (MATCH_HEADERS | OFFER_HEADERS)[name] for name in columns}
    return _count_distinct_cells(
        extract_document_cells(lake.where(col("model") == model), headers, keep=[])
    )


def profile_date_cells(lake: DataFrame) -> DataFrame:
    """Return each distinct date cell with its parsed ``match_date``."""
    match_date = cells.match_date(col("cell"))
    return _count_lake_cells(lake, LEAGUE, "date_text").withColumn(
        "match_date", match_date
    )


def profile_name_cells(lake: DataFrame) -> DataFrame:
    """Return each distinct team cell with its parsed ``team``."""
    team = cells.team_name(col("cell"))
    return _count_lake_cells(lake, LEAGUE, "team_1", "team_2").withColumn("team", team)


def profile_score_cells(lake: DataFrame) -> DataFrame:
    """Return each distinct score cell with its parsed ``home`` and ``away`` goals."""
    score_pair = cells.score_pair(col("cell"))
    scores = _count_lake_cells(lake, LEAGUE, "ht", "ft").withColumn("pair", score_pair)
    return scores.select("cell", "n_cells", "pair.*")


def profile_money_cells(lake: DataFrame) -> DataFrame:
    """Return each distinct currency cell with its parsed ``amount``."""
    cell_counts = _count_lake_cells(lake, INVEST, "profit_text", "investment_text")
    return cell_counts.withColumn("amount", cells.money(col("cell")))


def profile_ascii_folding(sheet_rows: DataFrame) -> DataFrame:
    """Return each distinct team cell of the row feed with its ASCII form, ``folded``."""
    teams = _count_distinct_cells(sheet_rows.select("team_1", "team_2"))
    return teams.withColumn("folded", fold_ascii(col("cell")))
