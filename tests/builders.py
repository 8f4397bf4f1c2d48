"""Test data builders for workbooks, documents and tables.

All clubs, prices and corrupted cells in this module are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
import zipfile
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.tables import SCHEMAS, table_path

START = datetime(2020, 12, 30, tzinfo=UTC)
MATCH_HEADER = ["Date", "Team 1", "FT", "HT", "Team 2"]
OFFER_HEADER = ["Team", "Investment required", "Profit per goal"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using ``build_arrow_table``."""
    return spark.createDataFrame(build_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'


def _build_sheet_data_xml(rows: list[list]) -> str:
    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number: int, values: list) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return "".join(
        build_row_xml(row_number, values) for row_number, values in enumerate(rows, 1)
    )


def build_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX file. Each sheet is given as a list of rows or as raw row XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        relationships, sheet_entries = [
            ("strings", "sharedStrings", "/xl/sharedStrings.xml")
        ], ""
        for n, (name, rows) in enumerate(sheets.items(), 1):
            sheet_data = rows if isinstance(rows, str) else _build_sheet_data_xml(rows)
            archive.writestr(
                f"xl/worksheets/sheet{n}.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
            )
            relationships.append((f"r{n}", "worksheet", f"worksheets/sheet{n}.xml"))
            sheet_entries += (
                f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
            )
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml(("r", "officeDocument", "xl/workbook.xml")),
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(*relationships)
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        )
    return buffer.getvalue()


def build_offers_csv(rows: list[list]) -> str:
    """Build an offers CSV with CRLF line endings and no trailing newline."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([OFFER_HEADER, *rows])
    return buffer.getvalue().removesuffix("\r\n")


def format_date_cell(day: date) -> str:
    """Format a date as it appears in the source worksheets."""
    return f"({day:%a}) {day.day} {day:%b %Y} (W{day:%V})"


def build_match_document(season: str | None, cells: list) -> str:
    """Build the data lake JSON document for a worksheet row in ``MATCH_HEADER`` order."""
    return json.dumps({**dict(zip(MATCH_HEADER, cells)), "season": season})


def offer_document(cells: list) -> str:
    """Build the data lake JSON document for an offer record in ``OFFER_HEADER`` order."""
    return json.dumps(dict(zip(OFFER_HEADER, cells)))


class _EdgeCaseGenerator:
    """Generate random low-cardinality rows with frequent ties, duplicates and key collisions.

    The data is skewed: one season, one team and one day each account for about a third of the rows.
    """

    TEAMS = [
        "Alba",
        "alba",
        "Alba ",
        "Brae",
        "Cove",
        "Dale",
        "Eyot",
        "Fell",
        "Glen",
        "Holm",
        "",
    ]
    # The last two sort differently by code point than by UTF-16 code unit.
    ODD_TEAMS = ['Quo"te,\r\n FC', "Peña", "\uff21", "\U0001f600"]
    SEASONS = [
        "2017",
        "2018-19 A",
        "2019-20 A",
        "2021-22 A",
        "2022-23 A",
        "2022-23 É, 100%",
    ]
    ODD_SEASONS = ["2023-24 ", "2023-24 Cup", "Cup's", "\u0662\u0660\u0662\u0663", ""]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, alternatives: list, default: object, probability: float = 0.08):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def season(self) -> str:
        default = self.rarely(self.ODD_SEASONS, self.pick(self.SEASONS), 0.2)
        return self.rarely(["2023-24"], default, 1 / 3)

    def team(self) -> str:
        return self.rarely(["Hub"], self.pick(self.TEAMS), 1 / 3)

    def day(self, max_offset_days: int = 90) -> date:
        offset = self.rarely(
            [0], self.random.randrange(-max_offset_days, max_offset_days), 1 / 3
        )
        return START.date() + timedelta(days=offset)

    def moment(self) -> datetime:
        jitter = self.pick([0, 0, 0, 1, -1])
        return START + timedelta(
            minutes=30 * self.random.randrange(220), microseconds=jitter
        )

    def match_cells(self, error_rate: float) -> list:
        def generate_score() -> str | None:
            text = f"{self.random.randrange(3)}-{self.random.randrange(3)}"
            valid_score = self.pick(
                [text, text, text, None, None, f" {text[0]} - +1 ", f"{text}-awarded"]
            )
            return self.rarely(
                ["P-P", "3", "1-", "-1-2", "1.0-2", "9999999999-0"],
                valid_score,
                error_rate,
            )

        def generate_team() -> str | None:
            edge_case_teams = [
                None,
                "Alba",
                "St. Alba (2)",
                "Cove F.C.  (1)",
                "Bye ()",
                "Peña (3)",
                "Ørn (1)",
            ]
            return self.rarely(
                edge_case_teams, f"{self.team()} ({self.random.randrange(9)})"
            )

        edge_case_dates = [
            None,
            "30 Dec 2020",
            "(Wed)  30 DEC 2020  (W53)",
            "(Wed) 1 Jan 1500 (W1)",
        ]
        date_cell = self.rarely(edge_case_dates, format_date_cell(self.day(3)))
        date_cell = self.rarely(
            ["(Sat) 31 Feb 2020 (W9)", "(Sat) 5 Sep 2020"], date_cell, error_rate
        )
        return [
            date_cell,
            generate_team(),
            generate_score(),
            generate_score(),
            generate_team(),
        ]

    def offer_cells(self, team: str | None, error_rate: float) -> list:
        amounts = ["$1,000.00 ", "$2,000.005 ", "-$5.00", "7.", ".5", None, None]
        malformed_amounts = [
            "on request",
            "($5.00)",
            "1e3",
            "$99,999,999,999,999,999.00 ",
        ]
        return [
            team,
            *(
                self.rarely(malformed_amounts, self.pick(amounts), error_rate)
                for _ in range(2)
            ),
        ]

    def offer_rows(self, error_rate: float) -> list[list]:
        teams = self.random.sample(
            ["Hub ", " Alba", *self.TEAMS[3:], "Peña", "Cove\t", None], 6
        )
        return [
            self.offer_cells(self.rarely(teams, team, error_rate), error_rate)
            for team in teams
        ]

    def league_matches(self) -> list[tuple]:
        def generate_goals() -> int | None:
            return self.rarely([None, None, None, -1, 22], self.random.randrange(3))

        rows = []
        for n in range(900):
            teams = [
                self.rarely([None, None, *self.ODD_TEAMS], self.team(), 0.15)
                for _ in range(2)
            ]
            match_date = self.rarely([None], self.day(self.pick([3, 90])))
            scores = self.rarely(
                [[None] * 4], [generate_goals() for _ in range(4)], 0.15
            )
            row = (self.season(), match_date, *teams, *scores)
            rows.append(
                (3 * n - 50, *self.rarely([row, *(r[1:] for r in rows[-3:])], row, 0.2))
            )
        rows += [
            (9000 + n, "Undated", None, *["Hub", "Alba"][::n], 0, 0, 1, 0)
            for n in (1, -1)
        ]
        misspelt_rows = [
            (9100 + n, "Cup", None, *["Quarry", "Alba"][::n], 0, 0, 2, 1)
            for n in (1, -1)
        ]
        return self.random.sample(rows, len(rows)) + misspelt_rows

    def team_offers(self) -> list[tuple]:
        names = [*self.TEAMS[1:], *self.ODD_TEAMS, "Hub", "Hub", None, None]
        names += [
            "HÚB",
            "Covee",
            "Covee",
            "Dell",
            "Nobody Here",
            "--",
            "Quary",
            "QUARRY",
        ]
        prices = [0, 50_000, 50_000, 100_000, 150_000, -10_000]
        return [
            (
                n,
                name,
                self.rarely(
                    [None, Decimal(-7)],
                    self.pick([Decimal(10_000), Decimal("25000.01")]),
                ),
                self.rarely([None], Decimal(self.pick(prices)), 0.04),
            )
            for n, name in enumerate(names)
        ]

    def lake_docs(self) -> list[tuple]:
        edge_case_docs = [
            "[1]",
            "7",
            "null",
            "{}",
            '{"season": 2020, "Round": true, "x": [1], "": "é"}',
        ]
        batches = []
        for n in range(90):
            match_rows = [
                self.match_cells(0.005) for _ in range(self.random.randrange(1, 14))
            ]
            documents = [
                self.rarely(
                    edge_case_docs, build_match_document(self.season(), cells), 0.01
                )
                for cells in match_rows
            ]
            model = self.rarely([None, "league", "LEAGUE "], "LEAGUE")
            batches.append(
                (model, f"b{n}", self.rarely([START], self.moment(), 0.2), documents)
            )
        for n in range(40):
            documents = [offer_document(cells) for cells in self.offer_rows(0.02)]
            loaded_at = START + timedelta(days=self.random.randrange(-92, -80))
            batches.append(("INVEST", f"b{n}", loaded_at, documents))
        for n, (model, _, loaded_at, documents) in enumerate(
            self.random.sample(batches, 12)
        ):
            batches.append(
                (
                    model,
                    f"copy{n}",
                    loaded_at,
                    documents[::-1] * self.rarely([2], 1, 0.3),
                )
            )

        latest_loaded_at = START + timedelta(days=9)
        latest_docs = [
            build_match_document(
                season,
                [
                    format_date_cell(START),
                    f"{home} (1)",
                    *self.match_cells(0)[2:4],
                    away,
                ],
            )
            for season in ("2023-24", "2017", "Brand new")
            for home in ("Hub", *self.TEAMS[3:8])
            for away in ("Hub (1)", "Brae (2)", None)
        ]
        batches.append(("LEAGUE", "newest", latest_loaded_at, latest_docs))
        batches.append(("LEAGUE", "loses the tie", latest_loaded_at, latest_docs[:2]))
        batches.append(
            (
                "INVEST",
                "newest",
                latest_loaded_at,
                list(map(offer_document, self.offer_rows(0))),
            )
        )
        batches.append(
            (
                "invest",
                "mistagged",
                latest_loaded_at + timedelta(days=1),
                edge_case_docs,
            )
        )
        rows = [
            (
                id_file,
                document,
                loaded_at - timedelta(days=self.rarely([min(n, 1)], 0)),
                model,
            )
            for model, id_file, loaded_at, documents in batches
            for n, document in enumerate(documents)
        ]
        return [
            (2 * n, *row) for n, row in enumerate(self.random.sample(rows, len(rows)))
        ]

    def sheet_rows(self) -> list[tuple]:
        rows = []
        for n in range(700):
            cells = [
                self.rarely(["NA", "", "null"], cell, 0.02)
                for cell in self.match_cells(0.02)
            ]
            cells[1] = self.rarely(
                ["Pen\u0303a\u00a0(1)", "Oil\ufb01eld (2)"], cells[1], 0.03
            )
            source_file = self.pick(["a.xlsx", "a.xlsx", "A.xlsx", "b.xlsx"])
            notes = self.pick([None, "n/a", ' "said" \n so '])
            rows.append(
                (
                    n,
                    self.moment(),
                    source_file,
                    self.rarely(["NA"], self.season()),
                    "1",
                    *cells,
                    notes,
                )
            )
        rows += self.random.choices(rows, k=60)
        return self.random.sample(rows, len(rows))

    def files(self, contents: list) -> list[tuple]:
        contents += self.random.choices(contents, k=4)
        return [
            (
                n - 3,
                f"drop/{n}",
                START + timedelta(days=self.random.randrange(4)),
                content,
            )
            for n, content in enumerate(self.random.sample(contents, len(contents)))
        ]

    def workbook_files(self) -> list[tuple]:
        def generate_sheet() -> list[list]:
            rows = [
                self.rarely([[]], self.match_cells(0.01) + [7, "x"]) for _ in range(6)
            ]
            return [
                [*MATCH_HEADER, "Round", self.pick(["season", "Notes", None, "FT"])],
                *rows,
            ]

        contents = [
            build_workbook({self.season(): generate_sheet() for _ in range(2)})
            for _ in range(30)
        ]
        contents += [
            b"",
            b"not a workbook",
            contents[0][:-40],
            build_workbook({"2017": [MATCH_HEADER]}),
        ]
        contents += [
            build_workbook({"2017": generate_sheet(), "About": [["Author"]]}),
            build_workbook({"2017": []}),
        ]
        return self.files(contents)

    def offer_files(self) -> list[tuple]:
        contents = [build_offers_csv(self.offer_rows(0.02)) for _ in range(14)]
        contents += ["", "\ufeff\r\n", "Team", 'Team\n"open', "Team\na,b", ",\nx,y"]
        contents += [
            '\ufeffTerms,Team,,Team\n\n"a ""b""\r\nc"d,Gl"en,x,y\nNA\n""\nlone\rreturn\n'
        ]
        return self.files(contents)

    def season_requests(self) -> list[tuple]:
        labels = [
            *self.SEASONS,
            *self.ODD_SEASONS,
            None,
            " \t",
            "\n2023-24 ",
            "2023-24",
            "2017",
        ]
        labels += [
            "../2017",
            "a\\b",
            "a\x00b",
            "x" * 31,
            "x" * 32,
            "' OR 1=1 --",
            "a:b=*[1]",
            "..",
        ]
        return [(n, START, label) for n, label in enumerate(labels)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with many nulls, duplicates, ties and hot keys."""
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}
