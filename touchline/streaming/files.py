"""Streaming file ingestion that loads each file atomically and exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.curated.load import apply_files
from touchline.plans.lake.ingest import land_files
from touchline.plans.lake.parsing import MODELS, DocumentModel
from touchline.sources.dropped_files import PRICE_LISTS, WORKBOOKS, list_files
from touchline.sources.filesystem import FileSystem
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.runner import start_job


def ingest_files(
    warehouse: Warehouse, files_df: DataFrame, model: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a model's incoming files into the lake; failures are recorded in ``DELIVERIES``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        land_files(txn, batch, model)

    return start_job(
        warehouse, f"ingest_{model.lower()}", files_df, process_batch, every
    )


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    models: Sequence[DocumentModel] = MODELS,
) -> list[StreamingQuery]:
    """Load each new xlsx and CSV file under ``folder`` once, into the lake and the typed tables.

    Files are identified by path, so a corrected version needs a new name.
    """

    def start_model_job(model: DocumentModel, pattern: str) -> StreamingQuery:
        def process_batch(txn: Transaction, batch: DataFrame) -> None:
            apply_files(txn, {model: batch}, datetime.now(UTC))

        files_df = list_files(warehouse.spark, folder, pattern, stream=True)
        job_name = f"watch_{model.tag.lower()}_{uuid.uuid5(uuid.NAMESPACE_URL, folder_uri).hex}"
        return start_job(warehouse, job_name, files_df, process_batch, every)

    folder_uri = FileSystem(warehouse.spark, str(folder)).qualified(str(folder))
    return list(map(start_model_job, models, (WORKBOOKS, PRICE_LISTS)))
