"""Small edge-case test tables. All names, addresses and malformed text are synthetic."""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.tables import table_path

# Disable auto-broadcast joins and partition coalescing to exercise salting and range splitting.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

NOW = datetime(2025, 3, 20, 12)

# This local time doesn't exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_CUSTOMER_TYPES = [
    "Enterprise",
    "SMB",
    "SMB",
    "Startup",
    "smb",
    " SMB",
    "UNKNOWN",
    "Ünion",
    "",
    None,
]
_PLANS = ["Starter", "Pro", "Enterprise", "Add-on", "Legacy", "pro", None]
_AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    0.05,
    0.1,
    0.2,
    19.99,
    100,
    100,
    2500,
    5000,
    5000.01,
    -35.5,
    None,
]
_DAYS_AGO = [
    0,
    1,
    14,
    15,
    16,
    29,
    30,
    31,
    45,
    59,
    60,
    61,
    90,
    91,
    170,
    384,
    385,
    444,
    445,
    530,
]
_NUMBER_TEXTS = [
    "12.50",
    " 7 ",
    "+3.",
    ".5",
    "1e2",
    "2.5E-3",
    "0",
    "-4",
    "100.005",
    "1e999",
    "NaN",
]
_NUMBER_TEXTS += [
    "Infinity",
    "12d",
    "0x1F",
    "1,200.50",
    "$5",
    "-$1,200.50",
    "($3)",
    "€4",
    "5\n",
]
_NUMBER_TEXTS += ["\t6", "１２", "1_0", "", "NA", "$\xa08\u2003", None]
_DATE_TEXTS = [
    "2024-01-05",
    "2024-1-5",
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    "2024-01-05 ",
]
_DATE_TEXTS += [
    "soon",
    "1920-01-01",
    "1919-12-31",
    "2025-03-21",
    "2025-03-22",
    "2024-01-05\n",
]
_DATE_TEXTS += [
    "0000-01-01",
    "",
    "2024-001-05",
    "2025-03-09 02:30:00",
    "9/3/2025 02:30:00",
]
_DATE_TEXTS += [
    "2025-03-09T02:30:00Z",
    "2024",
    " 2024-6-1 23:59:59 ",
    "2024-06-01 24:00:00",
]
_DATE_TEXTS += ["12/31/2024 10:00:00", "05/01/2024", None]
_FREE_TEXTS = [
    "São Paulo",
    "\xa0New-York!\t",
    "  ",
    "",
    "ÉCOLE\u3000",
    "a  b",
    "Жили ☆ x",
    None,
]
_SEGMENT_TEXTS = [
    "B 2 B",
    " sme\t",
    "ENTERPRISE",
    "Small Medium Enterprise",
    "x",
    "",
    None,
]
_ERRORS = [
    'said "no", twice',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "#",
    "",
    None,
    None,
]

_SALES_HEADER = b"customer_id,order_id,amount,date,segment\n"
UPLOADS = {
    "good.csv": _SALES_HEADER + b"c,o,1.5,2024-01-05,SMB\n" * 100,
    "short.CSV": _SALES_HEADER + b"c,o, 1e2 ,2024-01-05,SMB\n" * 99,
    "empty.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\r\n\n",
    "header only.csv": _SALES_HEADER,
    "quoted.csv": b'\n"amount",notes\r\n"1,5","say ""hi""\r\n\r\nbye"\r\n\r\n2,""\r\n3,5" disk',
    "latin.csv": b"segment;amount;customer_id\nCaf\xe9;3;\n;x;k\n",
    "marked.csv": b"\xef\xbb\xbfcustomer_id,customer_name,transaction_amount,transaction_date\n"
    b"1,Zo\xc3\xab,2.5,2024-02-30\n2,,,2024-02-29T10:00\n",
    "tabs.csv": b"Market\tOrder Time\tTotal\tUser\na,b\t2024-03-01 10:00\t\tu\n\tx\t-2\t\n",
    "numbers.csv": b"total,units\n1,2\n,3\n",
    "long record.csv": b"a,amount\n1,2\n1,2,3\n",
    "short record.csv": b"a,amount,b\n1,2,\n1\n",
    "one column.csv": b'amount\n1\n \n""\nNaN\n',
    "twice.csv": b"amount,amount,,Date\n1,x,y,2024-01-01\n",
    "huge field.csv": b'notes,amount\n"' + b'ab""\n' * 40_000 + b'",1\n',
    "many.csv": b"total\n" + b"1\n" * 10_001,
    "flat.json": b'[{"id": 1, "customer_id": 2, "amount": 3, "status": "\\u00e9"}, {}]',
    "nested.JSON": b'\xef\xbb\xbf [{"customer": {"name": "Z", "id": 7}, "amount": 1e2, "x": []}]\n',
    "mistyped.json": b'[{"id": 1.0, "customer_id": "2", "customer": {"id": 5, "name": 6},'
    b' "amount": "3", "status": true}, {"id": true, "customer": [{"id": 1}], "amount": -0.5},'
    b' {"id": 99999999999999999999, "customer": "x", "status": {"a": 1}, "ID": 4, "amount": null}]',
    "repeated key.json": b'[{"id": 1, "id": 2, "customer": {"id": 3, "id": 4}}]',
    "none.json": b"[]",
    "empty.json": b"",
    "cut.json": b'[{"id": 1}, {"id": 2',
    "trailing.json": b'[{"id": 1}] [{"id": 2}]',
    "smuggled.json": b'[{"id": 1}], "more": []',
    "unwrapped.json": b'[]], "parts": [[{}], [{"id": 1}]',
    "comma.json": b'[{"id": 1},]',
    "object.json": b'{"id": 1}',
    "scalars.json": b'[{"id": 1}, 2]',
    "null element.json": b'[{"id": 1}, null]',
    "single quotes.json": b"[{'id': 1}]",
    "not a number.json": b'[{"amount": NaN}]',
    "latin.json": b'[{"status": "\xe9"}]',
    "sheet.xlsx": b"PK\x03\x04\x00\x01\x02",
    "notes.csv.txt": _SALES_HEADER,
    "csv": _SALES_HEADER,
}
PARTNER_FILES = UPLOADS | {
    "_hidden.csv": _SALES_HEADER + b'c,o,x,,\nc,o\nc,o,1,d,s,more\n,,,,\n""\nc,o, ,d,s',
    ".dot.csv": b"\xef\xbb\xbfextra,"
    + _SALES_HEADER
    + b'\r\n1,"a""b","x,\r\ny","1e3",a\rb, s \r\n',
    "zero.csv": _SALES_HEADER + b"c,o,1,d,\x00\n",
    "cut character.csv": _SALES_HEADER + b"c,o,1,d,\xc3",
    "surrogate.csv": _SALES_HEADER + b"c,o,1,d,\xed\xa0\x80\n",
    "replacement.csv": _SALES_HEADER + b"c,o,1e999,d,\xef\xbf\xbd\n",
    "wide.csv": (_SALES_HEADER.decode() + "c,o,1,d,é\n").encode("utf-16"),
    "unclosed.csv": _SALES_HEADER + b'c,o,1,d,"s\nc,o,1,d,s\n',
    "closed early.csv": _SALES_HEADER + b'c,o,1,"d"x,s\n',
    "amount twice.csv": b"amount," + _SALES_HEADER + b"1,c,o,1,d,s\n",
}


def _get_column_types(table_name: str) -> dict[str, str]:
    return dict(column.split() for column in TABLE_SCHEMAS[table_name].split(","))


def write_rows(path: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file using the table's schema; missing columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in _get_column_types(table_name).items()
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables and return the folder; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def to_landing_rows(
    files: Mapping[str, bytes], uploaded_at: datetime = DST_GAP_TIMESTAMP
) -> list[dict]:
    """Convert a mapping of file names to contents into landing table rows."""
    return [
        {"file_name": name, "uploaded_at": uploaded_at, "content": content}
        for name, content in files.items()
    ]


def generate_tables(seed: int = 1, scale: float = 1) -> dict[str, list[dict]]:
    """Generate all tables from small pools of edge-case values, so ties and boundaries recur."""
    rng = random.Random(seed)
    dates = [(NOW - timedelta(days=ago)).date() for ago in _DAYS_AGO] + [None]
    offsets = [timedelta(), timedelta(), timedelta(microseconds=1), timedelta(hours=1)]
    timestamps = [
        NOW - timedelta(days=ago) - offset for ago in _DAYS_AGO for offset in offsets
    ]
    timestamps += [DST_GAP_TIMESTAMP, None] * 3
    customer_ids = [1] * 20 + [*range(2, 40), 5_000_000_001, None, None]

    def generate_rows(
        count: int, **columns: Sequence | Callable[[int], object]
    ) -> list[dict]:
        return [
            {
                col: spec(n) if callable(spec) else rng.choice(spec)
                for col, spec in columns.items()
            }
            for n in range(1, max(round(count * scale), 1) + 1)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    payments = generate_rows(
        500,
        transaction_id=["hot"] * 60 + [f"t{n}" for n in range(300)],
        customer_id=customer_ids,
        transaction_date=timestamps,
        amount=_AMOUNTS,
        customer_type=_CUSTOMER_TYPES,
        product=_PLANS,
        payment_status=["Success"] * 5
        + ["Failed", "Failed", "Refunded", "success", None],
        payment_method=["card", "wallet", "Card", None],
        region=["North", "South", None],
        device_type=["API", "Mobile", None],
        error_message=_ERRORS,
        received_at=lambda n: NOW - timedelta(days=rng.randrange(120), microseconds=n),
    )
    redelivered_payments = [
        {**row, "received_at": row["received_at"] + timedelta(days=50, seconds=1)}
        for row in payments[::10]
    ]
    intake_records = generate_rows(
        200,
        row_no=lambda n: n * n,
        customer_id=[1, 1, 2, 3, 4, 5, 6, 7, None],
        customer_name=_FREE_TEXTS,
        email=["ann@example.com", "ann.example.com", "@", "", None],
        phone=["5550100123", "5550100123\n", "555010012", "５５５０１００１２３", None],
        age=[0, 35, 150, 151, -1, None],
        birth_date=_DATE_TEXTS,
        city=_FREE_TEXTS,
        customer_segment=_SEGMENT_TEXTS,
        product_category=["Tools", "tools", " Tools", "", None],
        transaction_date=_DATE_TEXTS + _DATE_TEXTS[:3] * 6,
        amount=_NUMBER_TEXTS,
        price=_AMOUNTS,
        is_active=[
            "yes",
            "y",
            "true",
            "1",
            "no",
            "n",
            "false",
            "0",
            "Yes",
            " 1",
            "",
            None,
        ],
        signup_date=_DATE_TEXTS,
        start_date=_DATE_TEXTS[:4],
        end_date=_DATE_TEXTS[:6],
        status_date=dates + [None] * 150,
        notes=_FREE_TEXTS,
    )
    intake_duplicates = [
        {**row, "row_no": row["row_no"] + 1} for row in intake_records[::7]
    ]
    crm_customers = generate_rows(
        60,
        customer_id=lambda n: n,
        customer_name=_FREE_TEXTS,
        customer_type=_CUSTOMER_TYPES,
        industry=["Clinics", "Retail", "Schools", "Transport", None],
        country=["USA", "USA", "usa", "USA ", None],
        signup_date=[*dates, date(2026, 1, 1)],
        deleted_at=[None, None, None, NOW],
        product=_PLANS,
        age=[20, 30, 30, 40, 50, 80, 81, 999, -1, None],
        revenue=[*_AMOUNTS, 1_000_000.0],
        lifetime_value=_AMOUNTS,
        support_tickets=[0, 2, 3, 5, 6, None],
        first_response_hours=[0.0, 1.9, 2.0, 4.0, 4.1, 24.0, 24.1, None],
        retention_days=[365, 365, None],
        engagement=lambda n: n / 10,
        transactions_per_month=lambda n: n // 4 + rng.randrange(4),
        satisfaction_score=lambda n: 5 - n / 20 - rng.random(),
        churn=[0, 0, 0, 1, None],
    )
    reports = generate_rows(
        400,
        outlet_id=[1, 1, 1, 2, 3],
        date=[
            NOW.date() - timedelta(days=ago) for ago in [*range(70), *range(140, 170)]
        ],
        daily_revenue=[5000.0, 4999.99, 7000.1, 7000.2, 50000.0, 0.0, None] * 4
        + [500_000.0],
        transaction_count=[100, 99, 500, 10_000, None] * 6 + [90_000],
        signup_rate=[10, 500, 501, None],
    )
    reports += generate_rows(40, outlet_id=[4], date=dates[:-1], daily_revenue=[0.1])
    reports += [{"outlet_id": 5, "date": NOW.date()}]
    signup_flags = dict.fromkeys(
        list(_get_column_types("signups"))[4:], [1, 1, 0, 2, None]
    )
    return {
        "payments": add_duplicates(payments + redelivered_payments),
        "order_feed": add_duplicates(
            generate_rows(
                300,
                source_file=["week 1.csv", "NA"],
                customer_id=["K1", "K2", " ", "na", "N/A", "", None],
                order_id=["O1", "O2", "NULL", None],
                amount=_NUMBER_TEXTS,
                date=_DATE_TEXTS,
                segment=[*_CUSTOMER_TYPES, "NaN"],
            )
        ),
        "upload_files": to_landing_rows(UPLOADS),
        "partner_files": to_landing_rows(PARTNER_FILES),
        "intake_records": intake_records + intake_duplicates,
        "pick_logs": add_duplicates(
            generate_rows(
                80,
                order_id=range(30),
                station=["A", "a", None],
                pick_duration_seconds=[-4, 0, 1, 96, 480, 2400, 12_000, None],
                item_count=[0, 1, 3, 5, -1, None],
            )
        ),
        "crm_customers": crm_customers,
        "customer_orders": generate_rows(
            400,
            order_id=lambda n: n,
            customer_id=customer_ids,
            order_date=dates,
            order_amount=_AMOUNTS,
            order_status=["completed"] * 5 + ["Completed", "pending", None],
        ),
        "order_items": generate_rows(
            600,
            item_id=lambda n: n,
            order_id=[1] * 150 + [*range(2, 300), 9_999, None],
            product_id=[1, 1, 1, 2, 3, 4, 99, None],
            quantity=[1, 1, 2, 1000, 0, -1, None],
            unit_price=_AMOUNTS,
        ),
        "products": generate_rows(
            6, product_id=lambda n: n, product_name=_FREE_TEXTS, category=["A", None]
        ),
        "signups": generate_rows(
            160,
            user_id=lambda n: n,
            created_at=timestamps,
            email_verified_at=[NOW, None],
            first_purchase_at=[NOW, None, None],
            **signup_flags,
        ),
        "logins": generate_rows(
            200, login_id=lambda n: n, user_id=customer_ids, login_date=dates
        ),
        "daily_reports": add_duplicates(
            list({(row["outlet_id"], row["date"]): row for row in reports}.values())
        ),
    }
