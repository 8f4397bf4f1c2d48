"""Test parsing source files, ingesting them into the lake and loading the curated tables."""

from __future__ import annotations

import itertools
import json
import uuid
from contextlib import suppress

import pytest
from pyspark.sql.functions import array, col, from_json, inline, json_object_keys, size

from tests import builders, by_hand
from tests.builders import START, create_df
from tests.support import (
    assert_matches_reference,
    to_multiset,
    get_reference_rows,
    get_executed_plan,
    collect_row_counts,
    settings,
    read_table_rows,
)
from touchline.plans.curated import queries as curated
from touchline.plans.lake import ingest, queries
from touchline.schemas import AMOUNTS, LEAGUE, MATCH_KEY, SCORES
from touchline.sources.dropped_files import (
    read_offer_csv_files,
    read_text_csv,
    read_workbooks,
)
from touchline.sources.layouts import DELIVERIES, LAKE
from touchline.sources.tables import read_table
from touchline.sources.xlsx import ROWS_PER_BLOCK


def files(spark, table, contents):
    return create_df(
        spark,
        table,
        [(n, "path", START, content) for n, content in enumerate(contents)],
    )


def test_workbook_scan(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "workbook_files"):
        with suppress(by_hand.InvalidFileError):
            for sheet, (_, rows) in by_hand.parse_workbook_sheets(
                file["content"]
            ).items():
                expected += [
                    (file["file_id"], sheet, n, *c)
                    for n in rows
                    for c in rows[n].items()
                ]
    assert collect_row_counts(queries.workbook_scan(spark, data_dir)) == to_multiset(
        expected
    )


def test_csv_scan(spark, data_dir):
    records = by_hand.get_ingested_documents(data_dir, "offer_files")
    expected = [
        (file_id, n, *cell) for file_id, n, record in records for cell in record.items()
    ]
    assert collect_row_counts(queries.csv_scan(spark, data_dir)) == to_multiset(
        expected
    )


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(t) for n in range(7) for t in itertools.product('a,"\r\n', repeat=n)
    ]
    texts += [f"x,y\n{text}" for text in texts]
    expected = []
    for file_id, text in enumerate(texts):
        try:
            records = by_hand.offer_documents(text)
        except by_hand.InvalidFileError:
            expected.append((file_id, None, None, "unreadable"))
            continue
        rows = [
            (file_id, n, json.dumps(r, separators=(",", ":")), None) for n, r in records
        ]
        expected += rows or [(file_id, None, None, "no_rows")]
    actual_df = ingest.price_list_documents(files(spark, "offer_files", texts))
    assert collect_row_counts(
        actual_df.select("file_id", "row_no", "document", "problem")
    ) == to_multiset(expected)


def test_long_csv_fields_and_large_files_are_not_truncated(spark):
    long_field = 'say "yes",\r\n' * 50_000
    content = builders.build_offers_csv(
        [[long_field, "1", "2"], *[["Alba", "3", "4"]] * 50_000]
    )
    rows_df = read_offer_csv_files(files(spark, "offer_files", [content]))
    assert rows_df.count() == 50_001
    assert rows_df.where("row_no = 1").first().cells["Team"] == long_field


def test_parses_workbook_cell_types(spark):
    shared_strings = (
        "<si><t>Name</t></si>"
        '<si><r><t xml:space="preserve"> Pe</t></r><r><rPr><b/></rPr><t>ña </t></r>'
        "<rPh><t>hint</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="1"><c r="AA1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2"><v>9</v></c><c r="AA2" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="Z4"/><c><v>3.0</v></c></row>'
        '<row><c r="AA5"><v>1E3</v></c></row>'
        '<row><c r="AA6"><v>2.50</v></c></row>'
        '<row><c r="AA7" t="str"><f>A1</f><v>007</v></c></row>'
        '<row><c r="AA8" t="e"><v>#N/A</v></c></row>'
        '<row r="20"><c r="AA20" s="1"/></row>'
    )
    rows_df = read_workbooks(
        files(
            spark,
            "workbook_files",
            [builders.build_workbook({"S": sheet_xml}, shared_strings)],
        )
    )
    cells_by_row = {row.row_no: row.cells for row in rows_df.collect()}
    expected_values = [" Peña ", None, "3", "1000", "2.50", "007", None]
    assert cells_by_row == {
        n: {"Name": value} for n, value in enumerate(expected_values, 2)
    }


def test_multi_block_sheet_preserves_rows_and_row_numbers(spark):
    names = [[f"Club {n}"] for n in range(2, 2 * ROWS_PER_BLOCK + 3)]
    content = builders.build_workbook({"S": [["Name"], *names]})
    rows_df = read_workbooks(files(spark, "workbook_files", [content]))
    actual_df = rows_df.select("row_no", col("cells")["Name"])
    assert collect_row_counts(actual_df) == to_multiset(
        (n, name) for n, (name,) in enumerate(names, 2)
    )


@pytest.mark.parametrize(
    "damage",
    # Synthetic examples of corrupt sheet XML.
    [
        "<row><c>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row r="2000000"><c><v>1</v></c></row>',
    ],
)
def test_corrupt_sheet_marks_only_its_workbook_unreadable(spark, damage):
    valid_sheet = [["Name"], ["Alba"]]
    contents = [
        builders.build_workbook({"A": valid_sheet, "B": damage}),
        builders.build_workbook({"A": valid_sheet}),
    ]
    actual_df = read_workbooks(files(spark, "workbook_files", contents)).select(
        "file_id", "problem"
    )
    assert collect_row_counts(actual_df) == to_multiset([(0, "unreadable"), (1, None)])


@pytest.mark.parametrize(
    ("query", "table", "headers"),
    [
        (
            queries.ingest_workbooks,
            "workbook_files",
            ["season", "Date", "Team 1", "Team 2", "HT", "FT"],
        ),
        (queries.ingest_offer_files, "offer_files", builders.OFFER_HEADER),
    ],
)
def test_ingest(spark, data_dir, query, table, headers):
    result_df = query(spark, data_dir).withColumnRenamed("record_no", "row_no")
    value_cols = result_df.drop("file_id", "row_no", "id_file", "n_keys").columns
    expected = [
        (file_id, n, len(document), *map(document.get, headers))
        for file_id, n, document in by_hand.get_ingested_documents(data_dir, table)
    ]
    assert collect_row_counts(
        result_df.select("file_id", "row_no", "n_keys", *value_cols)
    ) == to_multiset(expected)
    batches = result_df.select("file_id", "id_file").distinct().collect()
    assert (
        len(batches)
        == len(dict(batches))
        == len({uuid.UUID(row.id_file) for row in batches})
    )


def test_reingestion_creates_new_batches_in_delivery_order(
    spark, warehouse, awkward_dir
):
    workbooks_df = read_table(spark, awkward_dir, "workbook_files")
    for _ in range(2):
        txn = warehouse.begin()
        ingest.land_files(txn, workbooks_df, LEAGUE)
        txn.publish()
    n_documents = 2 * len(by_hand.get_ingested_documents(awkward_dir, "workbook_files"))
    lake_df = warehouse.read(LAKE)
    deliveries_df = warehouse.read(DELIVERIES)
    assert lake_df.count() == lake_df.select("id").distinct().count() == n_documents
    assert deliveries_df.count() == 2 * workbooks_df.count()
    rejection_reasons = {
        row.problem for row in deliveries_df.where("n_documents = 0").collect()
    }
    assert rejection_reasons == {"unreadable", "missing_columns", "no_rows"}
    ingested_df = deliveries_df.where("problem IS NULL")
    assert ingested_df.select("id_file").distinct().count() == ingested_df.count()
    rows_in_delivery_order = ingested_df.orderBy(
        "loaded_at", "modified_at", "file_id"
    ).collect()
    assert (
        ingested_df.orderBy("loaded_at", "id_file").collect() == rows_in_delivery_order
    )


def test_large_inputs_parse_without_shuffle_and_csv_without_python_udfs(
    spark, given_dir
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        workbook_docs_df = ingest.workbook_documents(
            read_table(spark, given_dir, "workbook_files")
        )
    offer_docs_df = ingest.price_list_documents(
        read_table(spark, given_dir, "offer_files")
    )
    assert "Exchange" not in get_executed_plan(workbook_docs_df) + get_executed_plan(
        offer_docs_df
    )
    assert "Python" not in get_executed_plan(offer_docs_df)


def test_file_intake_report(spark, data_dir):
    expected = []
    for source, table in (("workbook", "workbook_files"), ("offers", "offer_files")):
        first_id_by_content = {}
        for file in sorted(
            read_table_rows(data_dir, table), key=lambda file: file["file_id"]
        ):
            *validation_result, _ = by_hand.validate_file(file["content"], table)
            expected.append(
                (
                    source,
                    file["file_id"],
                    *validation_result,
                    first_id_by_content.get(file["content"]),
                )
            )
            first_id_by_content.setdefault(file["content"], file["file_id"])
    assert collect_row_counts(
        queries.file_intake_report(spark, data_dir)
    ) == to_multiset(expected)


def test_full_load_matches_incremental_refresh_per_file(spark, data_dir):
    curated_df = curated.full_load(spark, data_dir)
    matches_df = curated_df.where("entity = 'match'").select(*MATCH_KEY, *SCORES)
    offers_df = curated_df.where("entity = 'offer'").select("team", *AMOUNTS)
    assert collect_row_counts(matches_df) == to_multiset(
        by_hand.build_upserted_rows(data_dir, "workbook_files")
    )
    assert collect_row_counts(offers_df) == to_multiset(
        by_hand.build_upserted_rows(data_dir, "offer_files")
    )
    assert (
        curated_df.select("entity", "id").dropna().distinct().count()
        == curated_df.count()
    )


def test_files_to_best_investment(spark, data_dir, tmp_path):
    def build_rows_with_ids(table):
        return [
            (n, *row)
            for n, row in enumerate(by_hand.build_upserted_rows(data_dir, table))
        ]

    reference_dir = builders.write_tables(
        tmp_path,
        league_matches=build_rows_with_ids("workbook_files"),
        team_offers=build_rows_with_ids("offer_files"),
    )
    assert_matches_reference(
        curated.files_to_best_investment(spark, data_dir),
        "best_investment",
        reference_dir,
    )


def test_feed_rows_round_trip_through_json_documents(spark, data_dir):
    schema_ddl = ", ".join(
        f"`{header}` string" for header in ingest.FEED_HEADERS.values()
    )
    documents_df = queries.row_to_document(spark, data_dir)
    assert documents_df.where(size(json_object_keys("document")) != 8).isEmpty()
    parsed_df = documents_df.select(
        "row_id", inline(array(from_json("document", schema_ddl)))
    )
    columns = ["row_id", *ingest.FEED_HEADERS]
    expected = [
        tuple(map(row.get, columns))
        for row in get_reference_rows("prepared_rows", data_dir)
    ]
    assert collect_row_counts(parsed_df) == to_multiset(expected)


def test_splittable_csv_file_is_ingested_as_one_batch(spark, warehouse, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_bytes(b'Team,No. of seats\r\n"Al ""B"", C ",NA\r\nCove ,"1,000"')
    txn = warehouse.begin()
    documents_df = ingest.rows_to_documents(read_text_csv(spark, path))
    ingest.append_batch(txn, documents_df, "INVEST", "batch", START)
    txn.publish()
    assert collect_row_counts(
        warehouse.read(LAKE).select("id_file", "document")
    ) == to_multiset(
        [
            ("batch", '{"Team":"Al \\"B\\", C ","No. of seats":null}'),
            ("batch", '{"Team":"Cove ","No. of seats":"1,000"}'),
        ]
    )
