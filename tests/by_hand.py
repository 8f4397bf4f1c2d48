"""Naive single-machine reference implementations of file parsing and loading, to verify the jobs."""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tests.support import read_table_rows
from touchline.functions.cells import NULL_TOKENS


class InvalidFileError(Exception):
    """Raised when a file cannot be ingested. The message is the rejection reason."""


def _map_cells_to_header(header: dict, cells: dict) -> dict:
    row = {}
    for column in sorted(header):
        if header[column] and header[column] not in row:
            row[header[column]] = (
                None if cells.get(column) in NULL_TOKENS else cells.get(column)
            )
    return row


def parse_workbook_sheets(
    content: bytes,
) -> dict[str, tuple[list[str], dict[int, dict]]]:
    """Map each sheet name to its headers and its data rows, keyed by row number."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        raise InvalidFileError("unreadable") from None

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            t.firstChild.data for t in node.getElementsByTagName(tag) if t.firstChild
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part_paths = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        grid = {1: {}}
        for cell in find_elements(
            "xl/" + part_paths[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            column_letters, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell.childNodes:
                value = (
                    shared_strings[int(value)]
                    if cell.getAttribute("t") == "s"
                    else value
                )
                grid.setdefault(int(row_number), {})[
                    len(column_letters), column_letters
                ] = value
        rows = {
            n: _map_cells_to_header(grid[1], grid.get(n, {}))
            for n in range(2, max(grid) + 1)
        }
        sheets[sheet.getAttribute("name")] = list(grid[1].values()), rows
    return sheets


def parse_csv_records(content: str) -> list[dict]:
    """Parse a CSV file one character at a time and return its data records."""
    text = content.removeprefix("\ufeff") + "\n"
    records, fields, field_started, in_quotes, pos = [], [""], False, False, 0
    while pos < len(text):
        pair, character = text[pos : pos + 2], text[pos]
        pos += 1
        if in_quotes and pair == '""':
            fields[-1], pos = fields[-1] + '"', pos + 1
        elif character == '"' and (in_quotes or not field_started):
            in_quotes, field_started = not in_quotes, True
        elif not in_quotes and character == ",":
            fields, field_started = [*fields, ""], False
        elif not in_quotes and character == "\n":
            records += [fields] if field_started or len(fields) > 1 else []
            fields, field_started = [""], False
        elif in_quotes or pair != "\r\n" or pos == len(text) - 1:
            fields[-1], field_started = fields[-1] + character, True
    if in_quotes or not records or max(map(len, records)) > len(records[0]):
        raise InvalidFileError("unreadable")
    header, *data = (dict(enumerate(record)) for record in records)
    return [_map_cells_to_header(header, record) for record in data]


def fold(text: str | None) -> str | None:
    """Normalize the text to NFKD and drop non-ASCII characters."""
    return text and "".join(
        c for c in unicodedata.normalize("NFKD", text) if c.isascii()
    )


def workbook_documents(content: bytes) -> list[tuple[int, dict]]:
    """Return the row number and document for each row ingested from a workbook."""
    documents = []
    for sheet_name, (headers, rows) in parse_workbook_sheets(content).items():
        if "Team 1" not in headers or "Team 2" not in headers:
            raise InvalidFileError("missing_columns")
        for row_number, row in rows.items():
            teams = {header: fold(row[header]) for header in ("Team 1", "Team 2")}
            documents.append((row_number, {**row, **teams, "season": sheet_name}))
    return documents


def offer_documents(content: str) -> list[tuple[int, dict]]:
    """Return the record number and document for each record ingested from an offers CSV."""
    return list(enumerate(parse_csv_records(content), 1))


def parse_match(document: dict) -> tuple[tuple, list]:
    """Return the match key and scores. Raise ``ValueError`` if the document is malformed."""
    date_match = re.search(r"\(\w+\)\s(.+)\s", document.get("Date") or "")
    key = [
        document["season"],
        date_match and datetime.strptime(date_match[1].strip(), "%d %b %Y").date(),
    ]
    for header in ("Team 1", "Team 2"):
        name_match = re.search(r"([\w\s]+)\s\(\d*\)", document.get(header) or "")
        key.append(name_match and name_match[1].strip(" "))
    scores = []
    for cell in (document.get("HT"), document.get("FT")):
        home, away = (None, None) if cell is None else map(int, cell.split("-")[:2])
        scores += [home, away]
    if any(score and score >= 2**31 for score in scores):
        raise ValueError(scores)
    return tuple(key), scores


def parse_offer(document: dict) -> tuple[tuple, list]:
    """Return the offer key and amounts. Raise ``ValueError`` if the document is malformed."""

    def parse_amount(cell: str | None) -> Decimal | None:
        if cell is None:
            return None
        cleaned = re.sub("[$,]", "", cell).strip()
        if not re.fullmatch(r"[+-]?(\d{1,16}(\.\d*)?|\.\d+)", cleaned):
            raise ValueError(cell)
        return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)

    team = document.get("Team")
    amounts = [
        parse_amount(document.get(key))
        for key in ("Profit per goal", "Investment required")
    ]
    return (team and team.strip(" "),), amounts


READERS = {
    "workbook_files": (workbook_documents, parse_match),
    "offer_files": (offer_documents, parse_offer),
}


def get_ingested_documents(data_dir: str, table: str) -> list[tuple[int, int, dict]]:
    """Return the file ID, row number and document for each row ingested from a table of files."""
    documents = []
    for file in read_table_rows(data_dir, table):
        try:
            documents += [
                (file["file_id"], *row) for row in READERS[table][0](file["content"])
            ]
        except InvalidFileError:
            continue
    return documents


def validate_file(
    content: bytes | str, table: str
) -> tuple[str, int | None, int | None, list]:
    """Return a file's validation status, row count, malformed row count and parsed rows."""
    read, parse = READERS[table]
    try:
        documents = read(content)
    except InvalidFileError as error:
        return str(error), None, None, []
    parsed_rows = []
    for _, document in documents:
        try:
            parsed_rows.append(parse(document))
        except ValueError:
            continue
    key_counts = Counter(key for key, _ in parsed_rows if None not in key)
    checks = {
        "no_rows": not documents,
        "malformed": len(parsed_rows) < len(documents),
        "repeated_key": max(key_counts.values(), default=0) > 1,
    }
    status = next((name for name, failed in checks.items() if failed), "ok")
    return status, len(documents), len(documents) - len(parsed_rows), parsed_rows


def build_upserted_rows(data_dir: str, table: str) -> list[tuple]:
    """Return the typed rows produced by upserting the valid files in modification order."""
    values_by_key, null_key_rows = {}, []
    for file in sorted(
        read_table_rows(data_dir, table), key=lambda f: (f["modified_at"], f["file_id"])
    ):
        status, _, _, parsed_rows = validate_file(file["content"], table)
        for key, values in parsed_rows if status == "ok" else []:
            if None in key:
                null_key_rows.append((*key, *values))
            else:
                existing = values_by_key.get(key, values)
                values_by_key[key] = [
                    old if new is None else new for old, new in zip(existing, values)
                ]
    return null_key_rows + [(*key, *values) for key, values in values_by_key.items()]
