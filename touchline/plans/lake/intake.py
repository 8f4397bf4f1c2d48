"""A dry run of the load that reports each file's validation status to its sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, sha2, when

from touchline.operators.joins import lookup
from touchline.operators.lineage import checkpoint
from touchline.operators.merge import has_null
from touchline.plans.lake.ingest import FILE_READERS
from touchline.plans.lake.parsing import MATCH_MODEL, OFFER_MODEL, DocumentModel

_FILE_COLUMNS = ("file_id", "file_path", "problem")


def _verdicts(files: DataFrame, model: DocumentModel) -> DataFrame:
    documents = FILE_READERS[model.tag](files).withColumn("model", lit(model.tag))
    read_error = col("problem")
    by_key = (
        model.parse(documents, _FILE_COLUMNS)
        .groupBy(*_FILE_COLUMNS, *model.key)
        .agg(
            count_if(read_error.isNull()).alias("n"),
            count_if(read_error.isNull() & col("malformed")).alias("n_malformed"),
        )
    )
    by_file = by_key.groupBy(*_FILE_COLUMNS).agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_malformed").alias("n_malformed"),
        bool_or((col("n") > 1) & ~has_null(model.key)).alias("repeats"),
    )
    validation_error = when(col("n_malformed") > 0, "malformed").when(
        col("repeats"), "repeated_key"
    )
    is_readable = read_error.isNull() | (read_error == "no_rows")
    return by_file.select(
        "file_id",
        "file_path",
        coalesce(read_error, validation_error, lit("ok")).alias("status"),
        *(
            when(is_readable, col(name)).alias(name)
            for name in ("n_rows", "n_malformed")
        ),
    )


def _find_duplicate_files(files: DataFrame) -> DataFrame:
    digest = sha2(col("content").cast("binary"), 256)
    digests = checkpoint(files.select("file_id", digest.alias("sha")))
    originals = digests.groupBy("sha").agg(F.min("file_id").alias("copy_of"))
    return lookup(digests, originals, ["sha"]).where("copy_of < file_id").drop("sha")


def build_intake_report(workbook_files: DataFrame, offer_files: DataFrame) -> DataFrame:
    """Report each file's status (``ok`` or a rejection reason) and any file it duplicates."""

    def build_report(source: str, files: DataFrame, model: DocumentModel) -> DataFrame:
        validated = _verdicts(files, model).join(
            _find_duplicate_files(files), "file_id", "left"
        )
        return validated.select(lit(source).alias("source"), "*")

    workbook_report = build_report("workbook", workbook_files, MATCH_MODEL)
    return workbook_report.unionByName(build_report("offers", offer_files, OFFER_MODEL))
