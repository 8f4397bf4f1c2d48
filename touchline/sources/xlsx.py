"""Decode xlsx files on the executors, since Spark has no built-in xlsx data source."""

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of rows per sheet in the xlsx format.
MAX_ROWS = 1_048_576
ROWS_PER_BLOCK = 2_000
BYTES_PER_READ = 16_384

# A block holds consecutive rows of one sheet, or the reason why a workbook has no rows.
BLOCK_TYPE = pa.struct(
    {
        "sheet": pa.string(),
        "headers": pa.list_(pa.string()),
        "first_row_no": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
        "problem": pa.string(),
        "cause": pa.string(),
    }
)

_DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The non-empty cell values of a sheet, keyed by row number and then column number.
Grid = dict[int, dict[int, str]]


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str = "*"
) -> Iterator[Element]:
    """Stream the children of the element at ``path`` (default: root), freeing them after use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(BYTES_PER_READ):
            parser.feed(chunk)
            for parent in document.iterfind(path):
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, dict[str, str]]:
    """Return the parts that ``part`` references, keyed by relationship type and then id."""
    directory, name = posixpath.split(part)
    parts: dict[str, dict[str, str]] = {}
    for rel in _iter_children(
        archive, posixpath.join(directory, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        )
        rel_type = posixpath.basename(rel.attrib["Type"])
        parts.setdefault(rel_type, {})[rel.attrib["Id"]] = target.lstrip("/")
    return parts


def _extract_string_text(element: Element, ns: str) -> str:
    """Concatenate a string element's plain text and rich text runs, ignoring phonetic hints."""
    text = element.findtext(ns + "t", "")
    for run in element.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    return text


def _extract_cell_text(cell: Element, ns: str, shared: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find(ns + "is")
        return (
            None if inline_string is None else _extract_string_text(inline_string, ns)
        )
    raw_value = cell.findtext(ns + "v")
    if raw_value and cell_type == "s":
        return shared[int(raw_value)]
    if raw_value and cell_type == "n" and float(raw_value).is_integer():
        number = Decimal(raw_value)
        return str(int(number)) if number == int(number) else raw_value
    return raw_value


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_sheet(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Grid:
    grid, row_no, column_no_cache = {}, 0, {}
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        ns = _get_namespace(row)
        column_no = 0
        row_values = {}
        if row_no > MAX_ROWS:
            raise ValueError(f"row {row_no} is beyond the end of a sheet")
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_no_cache:
                column_no_cache[letters] = _parse_column_number(letters)
            column_no = column_no_cache[letters] or column_no + 1
            if text := _extract_cell_text(cell, ns, shared):
                row_values[column_no] = text
        if row_values:
            grid[row_no] = row_values
    return grid


def _read_sheets(content: bytes) -> list[tuple[str, Grid]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = _read_relationships(archive, "")["officeDocument"].values()
        parts = _read_relationships(archive, workbook_part)
        shared = [
            _extract_string_text(element, _get_namespace(element))
            for part in parts.get("sharedStrings", {}).values()
            for element in _iter_children(archive, part)
        ]
        sheets = []
        for sheet in _iter_children(archive, workbook_part, "*/{*}sheets"):
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            if rel_id not in parts.get("chartsheet", {}):
                grid = _read_sheet(archive, parts["worksheet"][rel_id], shared)
                sheets.append((sheet.attrib["name"], grid))
        return sheets


def _iter_sheet_blocks(sheet_name: str, grid: Grid) -> Iterator[dict]:
    column_by_header: dict[str, int] = {}
    for column_no, header in sorted(grid.get(1, {}).items()):
        column_by_header.setdefault(header, column_no)
    end = max(grid, default=1) + 1
    for start in range(2, end, ROWS_PER_BLOCK):
        row_numbers = range(start, min(start + ROWS_PER_BLOCK, end))
        rows = [
            list(map(grid.get(row_no, {}).get, column_by_header.values()))
            for row_no in row_numbers
        ]
        yield {
            "sheet": sheet_name,
            "headers": list(column_by_header),
            "first_row_no": start,
            "rows": rows,
        }


def _iter_workbook_blocks(content: bytes, required: Sequence[str]) -> Iterator[dict]:
    try:
        sheets = _read_sheets(content)
    except _DECODING_ERRORS as error:
        yield {"problem": "unreadable", "cause": f"{type(error).__name__}: {error}"}
        return
    if any(not set(required) <= set(grid.get(1, {}).values()) for _, grid in sheets):
        yield {"problem": "missing_columns"}
    elif all(max(grid, default=1) <= 1 for _, grid in sheets):
        yield {"problem": "no_rows"}
    else:
        for sheet_name, grid in sheets:
            yield from _iter_sheet_blocks(sheet_name, grid)


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into one row per ``block``, one file at a time."""
    for batch in batches:
        file_metadata = batch.drop_columns(["content"])
        for index, content in enumerate(batch.column("content")):
            for block in _iter_workbook_blocks(content.as_py() or b"", required):
                yield file_metadata.slice(index, 1).append_column(
                    "block", pa.array([block], BLOCK_TYPE)
                )
