"""Extract the sales columns from a single uploaded file as strings. Runs inside Spark tasks."""

import csv
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import chain, islice, starmap
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

FILE_COLUMNS = ("date", "item_name", "category", "quantity", "unit_price")

# The row number relative to the header, followed by one value for each of FILE_COLUMNS.
Record = list[int | str | None]
# The columns missing from a file's header, and the file's records.
Contents = tuple[list[str], Iterator[Record]]


def read_validated(
    content: bytes, file_format: str, most_held: int = 100_000
) -> Contents:
    """Parse the entire file so that any error is raised before records are returned.

    Files with more than ``most_held`` records are parsed again instead of being buffered in memory.
    """
    read = read_workbook if file_format == "xlsx" else read_csv
    missing_columns, records = read(content)
    buffer = list(islice(records, most_held))
    return read(content) if sum(1 for _ in records) else (missing_columns, iter(buffer))


def read_csv(content: bytes) -> Contents:
    """Parse a UTF-8 CSV file and return its missing columns and its records."""
    rows = _iter_csv_records(content)
    header = next(rows, None)
    if header is None:
        raise ValueError("there is no header")
    col_indices = [
        header.index(name) if name in header else math.inf for name in FILE_COLUMNS
    ]
    records = (
        [
            row_no,
            *[fields[index] if index < len(fields) else None for index in col_indices],
        ]
        for row_no, fields in enumerate(rows, start=1)
    )
    return [name for name in FILE_COLUMNS if name not in header], records


def read_workbook(content: bytes) -> Contents:
    """Parse the first sheet of an .xlsx workbook and return its missing columns and its records."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    if archive.testzip():
        raise ValueError("the archive is damaged")
    sheet, shared_strings, uses_1904_epoch = _open_first_sheet(archive)
    rows = _iter_sheet_rows(sheet)
    first_row = dict(islice(rows, 1))
    header = {}
    for col_no, cell in first_row.pop(1, {}).items():
        header.setdefault(_get_cell_text(cell, shared_strings), col_no)

    def parse_row(row_no: int, cells: dict[int, Element]) -> Record:
        sales_cells = [cells.get(header.get(name)) for name in FILE_COLUMNS]
        sale_date, *rest = [
            None if cell is None else _get_cell_text(cell, shared_strings)
            for cell in sales_cells
        ]
        if sale_date and sales_cells[0].get("t", "n") == "n":
            sale_date = _serial_to_iso_date(sale_date, uses_1904_epoch)
        return [row_no - 1, sale_date, *rest]

    return [name for name in FILE_COLUMNS if name not in header], starmap(
        parse_row, chain(first_row.items(), rows)
    )


def _iter_csv_records(content: bytes) -> Iterator[list[str]]:
    """Yield the fields of each CSV record, skipping empty lines."""
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    # csv.reader would end a record at a bare CR, so mask it with a surrogate, which valid UTF-8 never contains.
    if has_bare_cr := content.count(b"\r") > content.count(b"\r\n"):
        text = (re.sub("\r(?!\n)", "\ud800", line) for line in text)
    # Append an empty line as a sentinel: it parses as an empty record unless a quote is left unclosed.
    for fields in csv.reader(chain(text, ["\n"])):
        if fields:
            yield (
                [field.replace("\ud800", "\r") for field in fields]
                if has_bare_cr
                else fields
            )
    if fields:
        raise ValueError("a quote is never closed")


def _open_first_sheet(archive: zipfile.ZipFile) -> tuple[io.IOBase, list[str], bool]:
    """Return the first sheet's XML stream, the shared strings, and whether dates use the 1904 epoch."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    part_paths = _read_relationships(archive, workbook_path)
    first_sheet = workbook.find("{*}sheets/{*}sheet")
    [rel_id] = (value for key, value in first_sheet.items() if key.endswith("}id"))
    shared_strings = []
    if "sharedStrings" in part_paths:
        string_table = ElementTree.fromstring(archive.read(part_paths["sharedStrings"]))
        shared_strings = [_extract_text(entry) for entry in string_table]
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    return archive.open(part_paths[rel_id]), shared_strings, uses_1904_epoch


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship target paths of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _iter_sheet_rows(sheet: io.IOBase) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield each row's number and its cells keyed by column number, skipping rows with no cells."""
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        cells = {}
        for cell in row:
            if cell.tag.endswith("}c"):
                col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
                cells[col_no] = cell
        if cells:
            yield row_no, cells
        row.clear()


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    namespace = cell.tag[:-1]
    if cell_type == "inlineStr":
        return "".join(_extract_text(entry) for entry in cell.findall(namespace + "is"))
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "e" or not raw_value:
        return None
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _extract_text(entry: Element) -> str:
    """Extract plain or rich text content, ignoring phonetic hints."""
    text_nodes = entry.findall("{*}t") + entry.findall("{*}r/{*}t")
    return "".join(node.text or "" for node in text_nodes)


def _serial_to_iso_date(serial: str, uses_1904_epoch: bool) -> str | None:
    """Convert an Excel date serial to ``yyyy-MM-dd``, or return None if it is invalid.

    Serial 60 in the 1900 date system is invalid because February 29, 1900 does not exist.
    """
    try:
        days = math.floor(float(serial))
        if uses_1904_epoch:
            return (date(1904, 1, 1) + timedelta(days)).isoformat()
        if days < 1 or days == 60:
            return None
        return (date(1899, 12, 31) + timedelta(days - (days > 60))).isoformat()
    except (ValueError, OverflowError):
        return None
