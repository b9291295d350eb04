"""Tests for loading uploaded files, including synthetic malformed and corrupt inputs."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.made_up import (
    HEADER,
    generate_edge_case_tables,
    make_text_cell,
    make_text_row,
    make_workbook,
    write_tables,
)
from tillfold.plans import loading, reporting
from tillfold.plans.steps.loading import scan_csv, scan_or_empty, scan_workbooks
from tillfold.sources.file_formats import FILE_COLUMNS, read_validated

NOON = datetime(2025, 3, 10, 12)


def write_upload_tables(folder, *files, **tables):
    rows = [
        (file_id, 1, name, NOON, content)
        for file_id, (name, content) in enumerate(files)
    ]
    return write_tables(folder, upload_files=rows, **tables)


def read(content, file_format):
    """Return the missing columns and the records, asserting that buffered and streamed reads match."""
    (missing_columns, buffered), (_, streamed) = (
        read_validated(content, file_format, buffer_limit) for buffer_limit in (100, 1)
    )
    records = list(buffered)
    assert records == list(streamed)
    return missing_columns, records


def as_csv(records):
    lines = (
        ",".join('"' + (value or "").replace('"', '""') + '"' for value in row)
        for row in records
    )
    return "\r\n".join(lines).encode()


def as_workbook(records):
    return make_workbook(
        "".join(
            make_text_row(row_number, row)
            for row_number, row in enumerate(records, start=1)
        )
    )


def test_csv_quoting_and_ragged_records():
    content = (
        "﻿\r\nquantity,date,quantity,item_name, category\r\n"
        '1,d1,9,"a,""b""\r\n\r\nc",x,surplus\r\n'
        "\n"
        '2,d2,9,5" pie\n'
        " \n"
        "3"
    )
    assert read(content.encode(), "csv") == (
        ["category", "unit_price"],
        [
            [1, "d1", 'a,"b"\r\n\r\nc', None, "1", None],
            [2, "d2", '5" pie', None, "2", None],
            [3, None, None, None, " ", None],
            [4, None, None, None, "3", None],
        ],
    )


def test_bare_carriage_return_is_preserved_in_csv_field():
    _, records = read(b'item_name,quantity\r\nA\rB,1\r\n"C\rD",2\n', "csv")
    assert records == [
        [1, None, "A\rB", None, "1", None],
        [2, None, "C\rD", None, "2", None],
    ]


def test_long_csv_field_is_not_truncated():
    _, [record] = read(b"item_name\n" + b"x" * 1_000_000, "csv")
    assert len(record[2]) == 1_000_000


@pytest.mark.parametrize("ending", [b'"open', b'"open\n', b"\xff", b"\xc4"])
def test_malformed_end_of_large_file_raises_before_yielding_records(ending):
    with pytest.raises(ValueError):
        read_validated(b"date\n" + b"2025-03-03\n" * 5000 + ending, "csv", most_held=10)


def test_workbook_cell_types():
    shared_strings = "<si><t>date</t></si><si><r><t>Fish </t></r><r><t>Pie</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c>'
        + make_text_cell("C1", "item_name")
        + make_text_cell("D1", "quantity")
        + make_text_cell("E1", "date")
        + make_text_cell("AB1", "unit_price")
        + "</row>"
        '<row r="2"><c r="A2"><v>45719.99</v></c><c r="C2" t="s"><v>1</v></c>'
        '<c r="D2"><f>1+2</f><v>3</v></c><c r="AB2"><v>2.4999999999999996</v></c></row>'
        '<row r="3"/>'
        '<row r="7">'
        + make_text_cell("A7", "45719")
        + '<c r="C7" t="e"><v>#REF!</v></c></row>'
        '<row><c><v>60</v></c><c/><c t="str"><f>A1</f><v>Tea</v></c></row>'
    )
    assert read(make_workbook(rows_xml, shared_strings), "xlsx") == (
        ["category"],
        [
            [1, "2025-03-03", "Fish Pie", None, "3", "2.4999999999999996"],
            [6, "45719", None, None, None, None],
            [7, None, "Tea", None, None, None],
        ],
    )
    _, records = read(make_workbook(rows_xml, shared_strings, from_1904=True), "xlsx")
    assert records[0][1] == "2029-03-04"


def test_upload_audit_reports_status_of_every_file(spark, tmp_path, caplog):
    valid_csv = f"{HEADER}\n2025-03-03,Pie,NA,2.9,1.5\nTOTAL,,,3,\n".encode()
    valid_workbook = as_workbook([["date", "quantity"], ["2025-03-04", "4"]])
    data_dir = write_upload_tables(
        tmp_path,
        ("a.xlsx.csv", valid_csv),
        ("b.Xlsx", valid_workbook),
        ("semicolons", valid_csv.replace(b",", b";")),
        ("blank.xlsx", make_workbook("")),
        ("open quote.csv", valid_csv + b'2025-03-03,"Pie\n'),
        ("latin.csv", valid_csv + b"\xe8orba"),
        ("empty.csv", b"\n\n"),
        ("null.csv", None),
        ("really csv.xlsx", valid_csv),
        ("cut.xlsx", valid_workbook[:-40]),
        ("flipped.xlsx", valid_workbook.replace(b"2025-03-04", b"2025-03-05")),
    )

    audit_rows = collect_sorted_rows(
        loading.upload_audit(spark, data_dir).drop("store_id")
    )
    assert audit_rows[:4] == [
        (0, "csv", "loaded", "", 2, 1, 1),
        (1, "xlsx", "loaded", "item_name,category,unit_price", 1, 0, 1),
        (2, "csv", "no_rows", HEADER, 2, 2, 0),
        (3, "xlsx", "no_rows", HEADER, 0, 0, 0),
    ]
    assert [row[2:] for row in audit_rows[4:]] == [("unreadable", None, 0, 0, 0)] * 7
    assert collect_sorted_rows(
        loading.load_csv_files(spark, data_dir, str(tmp_path / "out"))
    ) == [(0, 1, 1, date(2025, 3, 3), "Pie", None, 2, Decimal("1.5"), 3)]
    assert "Skipped 4 unreadable files; 1 more" in caplog.text
    faulty_files_df = spark.read.parquet(str(tmp_path / "out" / "faulty_csv_files"))
    assert {row.file_name for row in faulty_files_df.collect()} == {
        "semicolons",
        "open quote.csv",
        "latin.csv",
        "empty.csv",
        "null.csv",
    }
    assert collect_sorted_rows(loading.load_workbooks(spark, data_dir)) == [
        (1, 1, 1, date(2025, 3, 4), None, None, 4, 0, 0)
    ]
    assert (
        "never closed"
        in collect_sorted_rows(scan_or_empty(spark, data_dir), "file_id", "problem")[4][
            1
        ]
    )


def test_uploaded_files_produce_same_values_and_reports_as_till_rows(
    spark, tmp_path, awkward_dir
):
    tables = generate_edge_case_tables()
    records_by_store = {
        store_id: [
            row[5:10]
            for row in tables["till_rows"]
            if row[2] == store_id and any(row[5:10])
        ]
        for store_id in range(1, 9)
    }
    tables["upload_files"] = [
        (10 * store_id + index, store_id, name, NOON, serialize([FILE_COLUMNS, *rows]))
        for store_id, rows in records_by_store.items()
        for index, (name, serialize) in enumerate(
            [("a.csv", as_csv), ("a.xlsx", as_workbook)]
        )
    ]
    data_dir = write_tables(tmp_path, **tables)

    for scan in (scan_csv, scan_workbooks):
        actual = [
            tuple(value or None for value in row[3:])
            for row in collect_sorted_rows(scan(spark, data_dir))
        ]
        assert actual == [row for rows in records_by_store.values() for row in rows]
    per_store_df = reporting.weekly_report(spark, awkward_dir)
    per_file_df = reporting.weekly_report_per_file(spark, data_dir)
    assert_tables_equal(
        per_file_df.select(per_store_df.columns), per_store_df.union(per_store_df)
    )
    assert collect_sorted_rows(
        per_file_df.filter("total_revenue IS NULL"), "file_id"
    ) == [(60,), (61,), (80,), (81,)]


def test_loads_uploads_from_partitioned_folder(spark, tmp_path):
    records = [["date", "quantity"], ["2025-03-04", "4"]]
    for store_id, name, content in [
        (7, "a.csv", as_csv(records)),
        (9, "b.XLSX", as_workbook(records)),
    ]:
        (tmp_path / f"store_id={store_id}" / "march").mkdir(parents=True)
        (tmp_path / f"store_id={store_id}" / "march" / name).write_bytes(content)
    (tmp_path / "loose file.csv").write_bytes(as_csv(records))
    assert collect_sorted_rows(
        loading.load_csv_files(spark, str(tmp_path)), "store_id", "quantity"
    ) == [(7, 4)]
    audit_df = scan_or_empty(spark, str(tmp_path))
    assert collect_sorted_rows(audit_df, "store_id", "rows_read") == [
        (None, 0),
        (7, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(
        loading.load_workbooks(spark, str(tmp_path)), "store_id", "quantity"
    ) == [(9, 4)]
