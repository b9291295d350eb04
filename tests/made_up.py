"""Test data builders. All stores, dishes, files and data quality issues are synthetic."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tillfold.functions.stock_wordings import DEFAULT_TRANSLATIONS
from tillfold.operators.cleaning import clean_sales
from tillfold.sources.tables import SCHEMAS, table_path

MONDAY = date(2025, 3, 3)
HEADER = "date,item_name,category,quantity,unit_price"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_at_offset(offset):
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(offset)


def create_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[data_type])
            for (name, data_type), values in zip(fields, columns)
        }
    )


def create_df(spark, rows, schema):
    table = create_arrow_table(rows, schema)
    quoted_schema = ",".join(
        "`{}` {}".format(*field.split()) for field in schema.split(",")
    )
    return spark.createDataFrame(table, quoted_schema)


def create_sales_df(spark, *lines):
    """Create cleaned sales for store 1 from (day offset, item, quantity, price[, category]) tuples."""
    rows = [
        (
            1,
            str(date_at_offset(offset)),
            item,
            *(category or ["Mains"]),
            str(quantity),
            str(price),
        )
        for offset, item, quantity, price, *category in lines
    ]
    schema = "store_id bigint," + ",".join(
        f"{name} string" for name in HEADER.split(",")
    )
    return clean_sales(create_df(spark, rows, schema))


def till_rows(*lines, store=1):
    """Build raw rows for one till from (day offset, item, quantity, price) tuples, with increasing export IDs."""
    exported_at = datetime(2025, 3, 1)
    return [
        (
            1000 * store + n,
            1,
            store,
            1,
            exported_at,
            str(date_at_offset(offset)),
            item,
            "Mains",
            str(quantity),
            str(price),
            None,
        )
        for n, (offset, item, quantity, price) in enumerate(lines)
    ]


def write_tables(data_dir, **tables):
    """Write all tables as Parquet and return the data directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet file to a table stored as a directory."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_text_cell(address, text):
    return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'


def make_text_row(row_number, values):
    cells = (
        make_text_cell(f"{column_letter}{row_number}", value)
        for column_letter, value in zip("ABCDEFGH", values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def make_workbook(rows, shared_strings="", from_1904=False):
    """Build an XLSX workbook with ``rows`` in its first tab, which is stored as ``sheet2.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def make_relationships_xml(*relationships):
        entries = "".join(
            f'<Relationship Id="r{rel_id}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships, start=1)
        )
        return f"<Relationships>{entries}</Relationships>"

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Sales" sheetId="2" r:id="r2"/><sheet name="Notes" sheetId="1" r:id="r1"/>'
            "</sheets></workbook>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def generate_edge_case_till_rows():
    """Generate about 3,000 rows with ties, gaps, refunds, invalid values, duplicates, corrections and late exports."""
    rng = random.Random(7)
    dishes = [
        "Pie",
        "pie",
        "Pie ",
        "Pies",
        "Čorba",
        "Čorba",
        "Tea {tag}",
        '50% "Hot" $1\\',
        "🍕 Slice",
        "Ａle",
        "A very long name that is wider than its column",
        "N/A",
        None,
    ]
    menus = {
        1: dishes + [f"Dish {number}" for number in range(10, 300, 13)],
        2: dishes[:6],
        3: dishes[4:],
        4: ["Pie"],
        5: [None, "null"],
        6: dishes[:3],
        7: dishes[2:9],
    }
    is_open = {
        3: lambda offset: offset % 7 < 5 and not 20 < offset < 37,
        4: lambda offset: offset < 30,
        7: lambda offset: offset % 7 > 4,
    }
    quantities = [
        "1",
        "2",
        "2",
        "3",
        "3",
        "6",
        "0",
        "-2",
        "2.9",
        " 1e1 ",
        "0.4",
        "many",
        "1e14",
        None,
    ]
    dirty_prices = [
        "0",
        "free",
        "31.00",
        "0.31",
        "-1.5",
        "1.00005",
        "0.125",
        "2,5",
        None,
    ]
    rows, export_id = [], 0
    for store_id, menu in menus.items():
        for offset in filter(
            is_open.get(store_id, lambda _: rng.random() < 0.9), range(70)
        ):
            sale_date = date_at_offset(offset)
            valid_dates = [f"{sale_date}"] * 8 + [
                f" {sale_date} ",
                f"{sale_date}T23:59:59",
                f"{sale_date} 00:00:00",
            ]
            invalid_dates = [
                f"{sale_date:%d.%m.%Y}.",
                f"{sale_date:%Y/%m/%d}",
                f"{sale_date} 24:00:00",
                "2025-02-30",
                None,
            ]
            # 02:30 on 30 March does not exist in the session time zone (DST gap).
            exported_at = datetime.combine(sale_date, datetime.min.time()) + timedelta(
                days=1, minutes=150
            )
            exported_at += timedelta(hours=rng.choice([0] * 8 + [3.5, 24, 400]))
            for _ in range(2 if rng.random() < 0.15 else 1):
                export_id += 1
                exported_at += timedelta(hours=rng.choice([0, 0, 5]))
                till_id = store_id * 10 + rng.randrange(2)
                lines = [
                    (
                        export_id,
                        line_no,
                        store_id,
                        till_id,
                        exported_at,
                        rng.choice(
                            invalid_dates
                            if store_id == 6 or rng.random() < 0.05
                            else valid_dates
                        ),
                        dish,
                        rng.choice(
                            ["Mains", "Mains", "Mains", "Drinks", "mains", "NA", None]
                        ),
                        rng.choice(quantities),
                        (
                            rng.choice(dirty_prices)
                            if rng.random() < 0.15
                            else ["3.10", "2.79", "4.70"][(offset // 12 + store_id) % 3]
                        ),
                        rng.choice([None] * 6 + ['said "no",\nthen left\\', " x "]),
                    )
                    for line_no, dish in enumerate(
                        rng.choices(menu, k=len(menu) * 2 // 3 + 1)
                    )
                ]
                rows += lines * (2 if rng.random() < 0.1 else 1)
    sold_out_rows = [
        (
            -offset,
            0,
            2,
            29,
            datetime(2025, 4, 30),
            str(date_at_offset(offset)),
            "Bun",
            "Mains",
            "1",
            "0.5",
            None,
        )
        for offset in range(30, 55)
    ]
    return rows + sold_out_rows


def generate_edge_case_tables():
    """Generate rows for all six tables, based on ``generate_edge_case_till_rows``."""
    rng = random.Random(11)
    till_rows = generate_edge_case_till_rows()
    base_time = datetime(2025, 5, 20, 12)
    translations = {
        (key, lang): text
        for key, texts in DEFAULT_TRANSLATIONS.items()
        for lang, text in zip(("en", "sr"), texts)
        if key != "advice" and (key, lang) != ("rising_star", "sr")
    }
    translations["post_daily_special", "en"] = (
        "{item}{item} {sold} {unknown} {{tag}} %s $1 {description}"
    )
    translations["avg_daily", "sr"] = "Prosek 🍴 koji je duži od trideset znakova"
    week_ends = [None] * 6 + ["", "soon", "2025-02-30", " 2025-04-01", "2031-01-01"]
    week_ends += [str(date_at_offset(offset)) for offset in range(0, 80, 9)]
    csv_contents = [
        (
            f"{HEADER}\n"
            + "".join(
                f"{date_at_offset(rng.randrange(9))},Pie,Mains,{n},2.5\n"
                for n in range(6)
            )
        )
        for _ in range(6)
    ]
    uploads = [("week.csv", content.encode()) for content in csv_contents] + [
        (
            "week.XLSX",
            make_workbook(
                make_text_row(1, ["date", "quantity"])
                + make_text_row(2, [str(date_at_offset(1)), "4"])
            ),
        ),
        ("cut.xlsx", b"PK"),
        ("none.csv", None),
    ]
    return {
        "till_rows": till_rows,
        "outlets": [
            (1, "Hub", "North", "sr"),
            (2, None, "North", "SR"),
            (3, "Hill", None, "en"),
            (5, "Kiosk", "South", None),
            (6, "Lost", "South", "sr"),
            (8, "Unopened", "South", "sr"),
        ],
        "run_requests": [
            (
                request_id,
                rng.randint(1, 9),
                base_time + timedelta(hours=rng.randrange(6)),
                rng.choice(
                    ["report"] * 4
                    + ["menu", "social", "all", "all", None, "", "Report"]
                ),
                rng.choice(["en", "sr", "sr", None, None, "de", ""]),
                rng.choice(week_ends),
            )
            for request_id in range(300)
        ],
        "dish_descriptions": [
            ("Pie", "Has {item} in it,\n100% \\ $1"),
            ("pie", ""),
            ("Pies", None),
            ("House Special", "Ask the cook"),
            ("Never sold", "Fine"),
        ],
        "wordings": [(*key, text) for key, text in translations.items()],
        "upload_files": [
            (
                file_id,
                file_id % 2 + 1,
                name,
                base_time + timedelta(hours=file_id % 3),
                content,
            )
            for file_id, (name, content) in enumerate(uploads)
        ],
    }
