"""Parsing of lake documents and raw sheet rows into typed matches and offers.

Parsing never fails. An unparseable value becomes null and sets ``malformed``, so that each job
can choose between rejecting the whole batch and quarantining the row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, trim
from pyspark.sql.types import StringType

from touchline import schemas
from touchline.functions import cells
from touchline.functions.documents import to_lossless_json, extract_json_fields
from touchline.functions.folding import fold_ascii
from touchline.functions.football import winner
from touchline.operators.lineage import with_pushdown_barrier

# Source headers, keyed by the corresponding column name in the row feed.
MATCH_HEADERS = {
    "season": "season",
    "date_text": "Date",
    "team_1": "Team 1",
    "team_2": "Team 2",
    "ht": "HT",
    "ft": "FT",
}
OFFER_HEADERS = {
    "team_text": "Team",
    "investment_text": "Investment required",
    "profit_text": "Profit per goal",
}

ENVELOPE_COLUMNS = ("id", "id_file", "timestamp_inserted", "model")


def extract_document_cells(
    documents: DataFrame, headers: dict[str, str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and extract each document's ``headers`` as string columns."""
    values = extract_json_fields(
        to_lossless_json(col("document")), list(headers.values()), StringType()
    )
    return documents.select(*keep, inline_outer(array(values)).alias(*headers))


def parse_match_cells(
    df: DataFrame, keep: Sequence[str], spellings: Sequence[str] = ()
) -> DataFrame:
    """Parse string cells into key, scores and ``malformed``, retaining the ``keep`` columns."""
    parsed = df.select(
        *keep,
        "season",
        "date_text",
        "ht",
        "ft",
        with_pushdown_barrier(
            cells.match_date(col("date_text"), spellings).alias("match_date"),
            cells.team_name(col("team_1")).alias("home_team"),
            cells.team_name(col("team_2")).alias("away_team"),
            cells.score_pair(col("ht")).alias("half"),
            cells.score_pair(col("ft")).alias("final"),
        ),
    )
    malformed = col("season").isNull()
    malformed |= col("match_date").isNull() & cells.is_decorated_date(col("date_text"))
    for raw_col, parsed_col in (("ht", "half"), ("ft", "final")):
        malformed |= col(raw_col).isNotNull() & col(parsed_col).isNull()
    return parsed.select(
        *keep,
        *schemas.MATCH_KEY,
        col("half.home").alias("half_score_home"),
        col("half.away").alias("half_score_away"),
        col("final.home").alias("final_score_home"),
        col("final.away").alias("final_score_away"),
        malformed.alias("malformed"),
    )


def parse_matches(
    lake: DataFrame,
    keep: Sequence[str] = ENVELOPE_COLUMNS,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Parse match documents into key, scores and ``malformed``, retaining the ``keep`` columns."""
    documents = lake.where(col("model") == schemas.LEAGUE)
    return parse_match_cells(
        extract_document_cells(documents, MATCH_HEADERS, keep), keep, spellings
    )


def parse_offers(lake: DataFrame, keep: Sequence[str] = ENVELOPE_COLUMNS) -> DataFrame:
    """Parse offer documents into team, amounts and ``malformed``, retaining the ``keep`` columns."""
    documents = lake.where(col("model") == schemas.INVEST)
    parsed = extract_document_cells(documents, OFFER_HEADERS, keep).select(
        "*",
        with_pushdown_barrier(
            *(cells.money(col(f"{a}_text")).alias(a) for a in schemas.AMOUNTS)
        ),
    )
    malformed = lit(False)
    for amount in schemas.AMOUNTS:
        malformed |= col(f"{amount}_text").isNotNull() & col(amount).isNull()
    return parsed.select(
        *keep,
        trim("team_text").alias("team"),
        *schemas.AMOUNTS,
        malformed.alias("malformed"),
    )


def prepare_sheet_rows(df: DataFrame) -> DataFrame:
    """Normalize feed rows like workbook rows: nullify null tokens, fold teams, add ``season``."""
    text_cols = ("round_text", "date_text", "team_1", "ft", "ht", "team_2", "notes")
    normalized_cols = {name: cells.null_if_token(col(name)) for name in text_cols}
    for team_col in ("team_1", "team_2"):
        normalized_cols[team_col] = fold_ascii(normalized_cols[team_col])
    return df.withColumns({**normalized_cols, "season": col("sheet")})


def clean_sheet_rows(
    df: DataFrame, keep: Sequence[str] = ("row_id", "received_at")
) -> DataFrame:
    """Parse feed rows into the ``keep`` columns, key, scores, ``winner`` and ``malformed``."""
    return parse_match_cells(prepare_sheet_rows(df), keep).select(
        *keep,
        *schemas.MATCH_KEY,
        *schemas.SCORES,
        winner().alias("winner"),
        "malformed",
    )


@dataclass(frozen=True)
class DocumentModel:
    """A document type: its tag in the lake, its parser, and its key and value columns."""

    tag: str
    parse: Callable[..., DataFrame]
    key: tuple[str, ...]
    values: tuple[str, ...]


MATCH_MODEL = DocumentModel(
    schemas.LEAGUE, parse_matches, schemas.MATCH_KEY, schemas.SCORES
)
OFFER_MODEL = DocumentModel(
    schemas.INVEST, parse_offers, schemas.OFFER_KEY, schemas.AMOUNTS
)
MODELS = (MATCH_MODEL, OFFER_MODEL)


def models_with_date_formats(
    spellings: Sequence[str],
) -> tuple[DocumentModel, DocumentModel]:
    """Return ``MODELS`` with a match parser that also accepts the date formats in ``spellings``."""
    parse = partial(parse_matches, spellings=spellings)
    return replace(MATCH_MODEL, parse=parse), OFFER_MODEL
