"""Tests for input ingestion and CSV feed parsing. All files and people are synthetic; many are deliberately malformed."""

import csv
import io
import math
import re
import sqlite3
from contextlib import closing
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_rows_equal,
    read_input_rows,
    records,
    rows,
    run_sql,
    get_reference_sql,
    write_input_tables,
)
from tillworks.plans import incremental, ingest
from tillworks.sources.exports import (
    read_csv_feed,
    read_sqlite_table,
    load_shop_from_exports,
)
from tillworks.sources.schemas import (
    CATALOG_HEADERS,
    DATABASE_TABLES,
    INPUT_COLUMNS,
    LEGACY_HEADERS,
    NULL_TOKENS,
)
from tillworks.sources.shop import MissingInputError, Shop
from tillworks.sources.tables import Outputs

BYTE_ORDER_MARK = chr(0xFEFF)
LEGACY_HEADER_LINE = ",".join(LEGACY_HEADERS)
CATALOG_HEADER_LINE = ",".join(CATALOG_HEADERS)
EDGE_CASE_FILES = [
    (
        "legacy",
        f'{BYTE_ORDER_MARK}\r\n\n{LEGACY_HEADER_LINE}\r\n\r\n" A, ""B""\r\n\nC ",a@x.example,"NA", NA,""\r\n,,,,',
    ),
    (
        "legacy",
        'Note,"\tHome City ",Marketing Segment\xa0,Signup_Dt,EMAIL_ADDR,Customer Name,Note\n1,2,3,4,5,6,7\n',
    ),
    (
        "legacy",
        f'{LEGACY_HEADER_LINE}\nshort,row\na,b,c,d,e,f\n \n""\n"{"long, " * 20_000}{chr(34) * 2 * 9_000}",\\,NaN,Null,\n',
    ),
    ("legacy", f"{LEGACY_HEADER_LINE},Home City\na,b,c,d,e,f\n"),
    ("legacy", f"{LEGACY_HEADER_LINE.lower()}\na,b,c,d,e\n"),
    ("legacy", LEGACY_HEADER_LINE),
    ("legacy", ""),
    ("legacy", None),
    ("Legacy", f"{LEGACY_HEADER_LINE}\na,b,c,d,e\n"),
    (
        "catalog",
        f'{CATALOG_HEADER_LINE}\n 007 ,"a\nb",x,-1.50,2.005,-0\n7,a,x,1,-2.005,0\n7,b,x,1,1,0\n+1,a,x,1e3,.5,1.0\n\t1,,,1.,NaN,٣\n',
    ),
    (
        "catalog",
        f'{CATALOG_HEADER_LINE}\n{2**63},a,x,{"9" * 400},9999999999.995,{2**31}\n{2**63 - 1},a,x,"1\n",0.{"0" * 60}1,{-(2**31)}\n',
    ),
    (
        "catalog",
        f"{CATALOG_HEADER_LINE}\n{'0' * 40}7,late,x,Infinity,{'0' * 50}1.004{'9' * 50},N/A\n",
    ),
]


def parse_with_python(data_dir, feed, headers):
    csv.field_size_limit(10**7)
    parsed = []
    for file in read_input_rows(data_dir, "feed_files"):
        content = (file["content"] or "").removeprefix(BYTE_ORDER_MARK)
        header, *body = [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ] or [[]]
        header = [name.strip() for name in header]
        if file["feed"] == feed and all(header.count(name) == 1 for name in headers):
            values = [
                [record[header.index(name)] for name in headers]
                for record in body
                if len(record) == len(header)
            ]
            parsed += [
                (file["file_id"], *(None if v in NULL_TOKENS else v for v in record))
                for record in values
            ]
    return parsed


def cast_with_python(file_id, sku, name, category, price, cost, stock):
    def parse_number(text, pattern, convert, limit):
        value = (
            convert(text) if text and re.fullmatch(f" *-?{pattern} *", text) else None
        )
        return value if value is not None and -limit <= value < limit else None

    def round_to_cents(text):
        return Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=1000)
        )

    integer_pattern = "[0-9]+"
    decimal_pattern = r"[0-9]+(\.[0-9]+)?"
    numbers = [
        parse_number(sku, integer_pattern, int, 2**63),
        parse_number(price, decimal_pattern, float, math.inf),
    ]
    numbers += [
        parse_number(cost, decimal_pattern, round_to_cents, 10**10),
        parse_number(stock, integer_pattern, int, 2**31),
    ]
    num_invalid = sum(
        text is not None and value is None
        for text, value in zip((sku, price, cost, stock), numbers)
    )
    return file_id, numbers[0], name, category, *numbers[1:], num_invalid


@pytest.fixture(scope="module", params=["generated", "odd"])
def shop(request, medium_data, tmp_path_factory):
    if request.param == "generated":
        return medium_data
    files = [
        (file_id, feed, "2025-01-01 00:00:00", content)
        for file_id, (feed, content) in enumerate(EDGE_CASE_FILES)
    ]
    catalog = [
        (7, "stored", None, 1.0, 1, 0),
        (8, "b", None, 1.0, 1, None),
        (8, "a", None, 1.0, 1, 5),
        (None,) * 6,
    ]
    legacy = [
        ("Old", "A@X.example", "2001-1-1", None, None),
        ("No Email", None, None, None, None),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("feeds"),
        feed_files=files,
        supplier_catalog=catalog,
        legacy_customers=legacy,
    )


def test_legacy_feed_parsing_matches_python_csv_module(spark, shop):
    assert_rows_equal(
        ingest.read_legacy_feed(spark, shop),
        parse_with_python(shop, "legacy", LEGACY_HEADERS),
    )


def test_catalog_feed_casts_types_and_counts_invalid_numbers(spark, shop):
    expected = [
        cast_with_python(*record)
        for record in parse_with_python(shop, "catalog", CATALOG_HEADERS)
    ]
    assert_rows_equal(ingest.read_catalog_feed(spark, shop), expected)


@pytest.mark.parametrize("shop", ["odd"], indirect=True)
def test_rejected_files_and_records_are_quarantined_with_reason(spark, shop, tmp_path):
    ingest.read_legacy_feed(spark, shop, tmp_path)
    expected = [
        (2, 1, "2 fields for 5 headers"),
        (2, 2, "6 fields for 5 headers"),
        (2, 3, "1 fields for 5 headers"),
        (2, 4, "1 fields for 5 headers"),
        (3, 0, "header missing or repeated: Home City"),
        (4, 0, f"header missing or repeated: {', '.join(LEGACY_HEADERS)}"),
        (6, 0, "no header"),
        (7, 0, "no content"),
    ]
    assert_rows_equal(
        Outputs(spark, tmp_path).read("legacy_feed_quarantine").drop("text"), expected
    )


def test_catalog_upsert_keeps_latest_record_and_is_idempotent(spark, shop, tmp_path):
    export_order = sorted(
        (file["exported_at"], file["file_id"])
        for file in read_input_rows(shop, "feed_files")
    )
    age_by_file = {
        None: 1,
        **{file_id: -index for index, (_, file_id) in enumerate(export_order)},
    }
    feed_records = [
        cast_with_python(*record)
        for record in parse_with_python(shop, "catalog", CATALOG_HEADERS)
    ]
    candidates = [(*record[1:-1], record[0]) for record in feed_records]
    candidates += [
        (*row.values(), None) for row in read_input_rows(shop, "supplier_catalog")
    ]
    candidates.sort(
        key=lambda row: (
            age_by_file[row[6]],
            [(row[i] is None, row[i]) for i in (5, 4, 3, 1, 2)],
        ),
        reverse=True,
    )
    latest_by_sku = {row[0]: row for row in candidates if row[0] is not None}
    for _ in range(2):
        assert_rows_equal(
            incremental.upsert_supplier_catalog(spark, shop, tmp_path),
            latest_by_sku.values(),
        )
        quarantined = (
            Outputs(spark, tmp_path)
            .read("catalog_quarantine")
            .filter("reason = 'no SKU'")
        )
        assert quarantined.count() == sum(row[0] is None for row in candidates)


def test_legacy_upsert_matches_full_recompute(spark, shop, tmp_path):
    all_customers = read_input_rows(shop, "legacy_customers") + [
        row[1:] for row in parse_with_python(shop, "legacy", LEGACY_HEADERS)
    ]
    expected = rows(
        run_sql(
            write_input_tables(tmp_path / "all", legacy_customers=all_customers),
            get_reference_sql("clean_legacy_customers"),
        )
    )
    merged = incremental.upsert_legacy_customers(spark, shop, tmp_path / "out")
    assert_rows_equal(merged, [row for row in expected if row[-1] is not None])
    assert_rows_equal(
        Outputs(spark, tmp_path / "out").read("legacy_without_email"),
        [row for row in expected if row[-1] is None],
    )


def test_reports_all_missing_tables_and_columns_before_writing(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in")
    frames = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in INPUT_COLUMNS
        if name != "reviews"
    }
    frames["products"] = frames["products"].drop("cost")
    with pytest.raises(
        MissingInputError, match="missing column products.cost; missing table reviews"
    ):
        ingest.extract_source_tables(spark, Shop.from_frames(frames), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_inputs_are_cast_to_schema_without_timezone_shift(spark, tmp_path):
    utc_timestamps = pa.array(["2024-03-31 23:30:00Z"]).cast(pa.timestamp("us", "UTC"))
    source_table = pa.table(
        {
            "extra": ["x"],
            "session_date": utc_timestamps,
            "session_id": pa.array([1], pa.int32()),
        }
    )
    pq.write_table(source_table, tmp_path / "web_sessions.parquet")
    sessions = Shop.from_parquet(spark, tmp_path).sessions
    assert sessions.dtypes == [
        ("session_id", "bigint"),
        ("session_date", "timestamp_ntz"),
    ]
    assert str(sessions.first().session_date) == "2024-03-31 23:30:00"


@pytest.fixture(scope="module")
def database(small_data, tmp_path_factory):
    path = tmp_path_factory.mktemp("exports") / "shop #1.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        for table in DATABASE_TABLES:
            columns = [
                f"{name} {'TEXT' if dtype == 'string' else 'NUMERIC'}"
                for name, dtype in INPUT_COLUMNS[table].items()
            ]
            sqlite_table = table.removeprefix("shop_")
            connection.execute(f"CREATE TABLE {sqlite_table} ({', '.join(columns)})")
            text_rows = [
                [value if value is None else str(value) for value in row.values()]
                for row in read_input_rows(small_data, table)
            ]
            connection.executemany(
                f"INSERT INTO {sqlite_table} VALUES ({', '.join('?' * len(columns))})",
                text_rows,
            )
    return path


@pytest.mark.parametrize("table", DATABASE_TABLES)
def test_sqlite_tables_match_parquet_tables(spark, small_data, database, table):
    assert records(
        read_sqlite_table(spark, database, table, splits=3)
    ) == read_input_rows(small_data, table)


@pytest.mark.parametrize(
    "name", ["plain", '"two\nlines"'], ids=["splittable", "line breaks"]
)
def test_large_feed_is_read_in_parallel_and_malformed_records_are_quarantined(
    spark, tmp_path, name
):
    valid = [f"{sku},{name},Toys,9.5,2.00,7" for sku in range(30_000)]
    malformed = ["3,x,y,z,9.5,2.00,7", "4,short"]
    csv_path = tmp_path / "catalog.csv"
    csv_path.write_text(
        "\n".join(
            [",".join(CATALOG_HEADERS), *valid, *malformed, "-1,,NA,1.5,ask,", ""]
        )
    )

    parsed = read_csv_feed(spark, csv_path, "supplier_catalog").records
    assert len(parsed.inputFiles()) > 1
    assert_rows_equal(parsed.filter("sku < 0"), [(-1, None, None, 1.5, None, None, 1)])
    value_counts = parsed.filter("sku >= 0").groupBy(parsed.columns[1:]).count()
    assert_rows_equal(
        value_counts, [(name.strip('"'), "Toys", 9.5, Decimal("2.00"), 7, 0, 30_000)]
    )

    assert (
        load_shop_from_exports(
            spark, csv_path, csv_path, csv_path, quarantine_dir=tmp_path
        ).catalog.count()
        == 30_001
    )
    quarantined = rows(Outputs(spark, tmp_path).read("supplier_catalog_quarantine"))
    assert [(reason, text.strip()) for reason, text in quarantined] == [
        ("not 6 fields", text) for text in malformed
    ]
