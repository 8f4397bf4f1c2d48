"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import zlib
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.definitions import load_sql_definition
from touchline.sources.tables import table_path

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row id key count score kept keep_id text_key label held_out region first repeats host rule"
    " toxic weight chunk position ticket n_words _lookup_doc_id"
).split()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, a very long text and word, and duplicate IDs and rows."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (None, "a text without an id"),
        (None, None),
        (-4, generate_text(-4, 40_000)),
        (-5, "x" * 70_000),
        (-6, "Twice the Same Row, ÄÖÜ é 漢字 \U0001f600 and\u00a0more \x00\x1c"),
        (-6, "Twice the Same Row, ÄÖÜ é 漢字 \U0001f600 and\u00a0more \x00\x1c"),
        (-7, "one id"),
        (-7, "with two texts"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows plus ``CONFLICTING_COLUMNS``."""
    columns = {"doc_id": pa.int64(), "text": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()
