"""SQL views that always read the latest warehouse snapshot, whichever application wrote it.

Spark stores a view's SQL text and resolves its paths again for every query. These views reference
the manifests before the table directory, so each query finds all files of the latest manifest that
it sees, and skips the directories of superseded and uncommitted writes.
"""

from __future__ import annotations

from touchline.sources.filesystem import literal_path
from touchline.sources.warehouse import EMPTY_WRITE, Table, Warehouse

_MANIFEST_SCHEMA = "tables map<string, map<string, array<string>>>"


def _files(file_format: str, path: str) -> str:
    return "{}.`{}`".format(file_format, literal_path(path).replace("`", "``"))


def _build_snapshot_sql(warehouse: Warehouse, table: Table) -> str:
    segment_exprs = ", ".join(
        f"'{name}=' || {name}" for name in (*table.partitions, "write")
    )
    dir_expr = f"concat_ws('/', {segment_exprs})"
    return f"""
        WITH manifest AS (
            SELECT from_json(max_by(value, _metadata.file_name), '{_MANIFEST_SCHEMA}').tables AS tables
            FROM {_files("text", warehouse.manifests)}
        ), pieces AS (
            SELECT concat_ws('/', nullif(part, ''), substring_index(piece, '/', 1)) AS folder,
                   concat_ws('/', nullif(part, ''), piece) AS piece
            FROM manifest
            LATERAL VIEW explode(tables['{table.name}']) AS part, own
            LATERAL VIEW explode(own) AS piece
        )
        SELECT {", ".join(table.columns)}
        FROM {_files("parquet", f"{warehouse.root}/{table.name}")}
        WHERE array_contains((SELECT collect_set(folder) FROM pieces), {dir_expr})
          AND ({dir_expr} IN (SELECT piece FROM pieces)
               OR {dir_expr} || '/' || _metadata.file_name IN (SELECT piece FROM pieces))"""


def create_live_view(warehouse: Warehouse, table: Table) -> None:
    """Register a table as a temp view in which every query reads the latest consistent snapshot.

    Spark infers the schema from a file, so an empty table first gets an empty placeholder file.
    """
    txn, spark = warehouse.begin(), warehouse.spark
    if not txn.folders(table):
        segments = [
            table.name,
            EMPTY_WRITE,
            *(f"{name}=0" for name in table.partitions),
        ]
        txn.read(table).write.parquet(
            "/".join([warehouse.root, *segments]), mode="ignore"
        )
        warehouse.files.make_folder(warehouse.manifests)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {table.name} AS {_build_snapshot_sql(warehouse, table)}"
    )
