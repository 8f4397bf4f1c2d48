"""Readers for the xlsx workbooks and CSV price lists delivered to the landing zone.

Both readers take a DataFrame with ``file_id``, ``file_path``, ``modified_at`` and ``content``, and
return one row per data row, with ``row_no`` and a ``cells`` map keyed by header. A file without
data rows yields a single row with the reason in ``problem``, so a bad file never fails a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    exists,
    get,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from touchline.functions.cells import null_if_token
from touchline.operators.lineage import with_pushdown_barrier, repartition_if_few_splits
from touchline.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from touchline.sources.xlsx import decode_workbooks

FILE_COLUMNS = ("file_id", "file_path", "modified_at")
# Glob patterns for the two supported file types.
WORKBOOKS, PRICE_LISTS = "*.xlsx", "*.csv"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DECODED_WORKBOOK_SCHEMA = (
    "file_id bigint, file_path string, modified_at timestamp, block struct<sheet: string, "
    "headers: array<string>, first_row_no: int, rows: array<array<string>>, problem: string, "
    "cause: string>"
)

# CSV grammar as regexes. A quote opens only at the start of a field; a lone CR is ordinary text.
# Possessive quantifiers never backtrack, so matching is linear and cannot overflow the stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_BOM_PATTERN = r"\A\x{FEFF}"
_VALID_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"


def list_files(
    spark: SparkSession, path: str, pattern: str, *, stream: bool = False
) -> DataFrame:
    """Recursively load the files under ``path`` that match ``pattern``, as a batch or a stream."""
    reader = (
        (spark.readStream if stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    options = {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": True,
        **UNLIMITED_FILE_AGE_OPTIONS,
    }
    return reader.load(str(path), **options).select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def read_workbooks(files_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Parse xlsx files and return the rows of every sheet, tagged with the ``sheet`` name.

    Row 1 is the header, and ``row_no`` is the row number in the sheet. ``problem`` can be
    ``unreadable`` (with the decoding error in ``cause``), ``missing_columns`` (a sheet lacks a
    ``required`` header) or ``no_rows``.
    """
    content_df = repartition_if_few_splits(
        files_df.select(*FILE_COLUMNS, "content"), "file_id", splits_per_core=4
    )
    decode = partial(decode_workbooks, required=tuple(required))
    blocks_df = content_df.mapInArrow(decode, _DECODED_WORKBOOK_SCHEMA)
    exploded_df = blocks_df.select(*FILE_COLUMNS, "block.*").select(
        "*", posexplode_outer("rows").alias("index", "texts")
    )
    return exploded_df.select(
        *FILE_COLUMNS,
        "sheet",
        (col("first_row_no") + col("index")).alias("row_no"),
        map_from_arrays("headers", transform("texts", null_if_token)).alias("cells"),
        "problem",
        "cause",
    )


def _unquote_field(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT_PATTERN})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, quoted_pattern, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def _split_fields(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return transform(fields, _unquote_field)


def read_offer_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into records, using each file's own header.

    ``row_no`` numbers data records from 1. ``problem`` can be ``unreadable`` (no header, an
    unclosed quote, or a record with more fields than the header) or ``no_rows``. Spark's CSV source
    would apply one header to all files, so they are parsed with built-in expressions instead.
    """
    text, records = col("text"), col("records")
    text_df = files_df.select(
        *FILE_COLUMNS,
        regexp_replace(col("content").cast("string"), _BOM_PATTERN, "").alias("text"),
    )
    split_records = transform(
        regexp_extract_all(text, lit(_RECORD_PATTERN)), _split_fields
    )
    parsed_df = text_df.select(
        *FILE_COLUMNS,
        with_pushdown_barrier(
            when(text.rlike(_VALID_CSV_PATTERN), split_records).alias("records")
        ),
    )

    header = get(records, 0)
    has_extra_fields = exists(records, lambda record: size(record) > size(header))
    problem = when(header.isNull() | has_extra_fields, "unreadable").when(
        size(records) == 1, "no_rows"
    )
    validated_df = parsed_df.withColumns({"header": header, "problem": problem})
    data_records = when(col("problem").isNull(), F.slice(records, 2, size(records)))
    exploded_df = validated_df.select(
        *FILE_COLUMNS,
        "header",
        "problem",
        posexplode_outer(data_records).alias("index", "fields"),
    )

    def get_cell_by_header(name: Column) -> Column:
        first_position = array_position("header", name).cast("int")
        return null_if_token(try_element_at("fields", first_position))

    header_names = array_distinct(array_remove("header", ""))
    cells = map_from_arrays(header_names, transform(header_names, get_cell_by_header))
    return exploded_df.select(
        *FILE_COLUMNS,
        (col("index") + 1).alias("row_no"),
        when(col("problem").isNull(), cells).alias("cells"),
        "problem",
    )


def read_text_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header as string columns, converting null tokens to null.

    Use this reader for files too large for one task: Spark splits them, unless ``multi_line``
    allows line breaks within quotes. A file with a different header raises an error.
    """
    raw_df = spark.read.csv(
        str(path), header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )
    positional_df = raw_df.toDF(
        *(f"cell_{index}" for index in range(len(raw_df.columns)))
    )
    cleaned_df = positional_df.select(
        *(null_if_token(col(name)) for name in positional_df.columns)
    )
    return cleaned_df.toDF(*raw_df.columns)
