"""Generate small billing tables that cover many edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAYS = [
    date(1969, 12, 31),
    date(2019, 1, 31),
    date(2020, 2, 29),
    date(2020, 12, 31),
    date(2021, 1, 1),
    None,
]
DAYS += [
    date(2022, 1, 30),
    date(2022, 2, 14),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2022, 3, 4),
]
DAYS += [date(2099, 12, 31)]

# Includes fractional seconds, a pre-epoch timestamp and one in New York's DST gap.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2021, 3, 14, 2, 30),
    datetime(2022, 2, 22),
    None,
    None,
]
TIMES += [
    datetime(2022, 2, 25, hour, 0, 1, micros)
    for hour in (0, 9, 23)
    for micros in (0, 1, 999_999)
]
TIMES += [
    datetime(2022, 2, 28, 23, 59, 59, 999_999),
    datetime(2022, 3, 1),
    datetime(2022, 3, 3),
]

RUN_ID_BY_LOAD_DATE = {
    date(2022, 2, 27): "220580720004711",
    date(2022, 2, 28): "220590720004711",
    date(2022, 3, 1): "run-x",
}
RUN_IDS = [
    "203660000000001",
    "213660000000001",
    "22000000001234",
    "220018640012345",
    "22001863991234567",
    "",
]
RUN_IDS += ["220000000012345", "220010000012345\n", "٢٢٠٠١٠٠٠٠٠١٢٣٤٥"]
CONTRACTS = [-5, 0, 1, 1, 1, 1, 1, 1, *range(2, 14), 2**62]
STATUSES = ["A", "A", "a", " A ", "S", "s ", "D", "\tD", "é", "", " ", None]
USERS = ["op1", "OP1", " op1", "BATCH", 'a,"b"', "😀", "￿", "", None]
SERIALS = [f"{number:019d}" for number in range(60)] + [
    "00000 00000000000018F",
    "UNKNOWN",
    "٠" * 19,
    "",
    None,
] * 30
PORTS = [-17, -1, 0, 5, 5, 5, 5, 5, 5, 15, 16, 255, 256, 4097, 2**40, None]
TEXTS = [
    "Acme",
    "  two\t\r\n words ",
    "ÉCOLE x",
    'say "hi", \\o/\\',
    "a\rb",
    "😀" * 50,
    " ",
    "",
    None,
]
AMOUNTS = [
    Decimal(text) for text in ("0", "0.01", "-3.33", "12.50", "33.33", "100", "999.99")
] + [None]

FIELD_TEXTS = {
    "long": ["1", "2", "3", "+7", "-0", "007"] * 3
    + [" 1", "1.0", "1e3", "12A4", "٣", "9223372036854775808", '"4"'],
    "integer": ["12", "24"] * 4 + ["2147483648", "24m"],
    "decimal": ["5", "5.5", "-0.25", "+1.00"] * 3
    + ["1.", ".5", "1.234", "1E2", '"1,250"', "99999999999"],
    "date": ["02/29/2020", "10/10/1582"] * 4
    + ["02/29/2022", "3/4/2022", "2022-03-01", "01/01/20222", "01/01/-2022"],
    "timestamp_ntz": ["03/14/2021 02:30:00", "03/03/2022 23:59:59"] * 4
    + [
        "03/03/2022 24:00:00",
        "03/03/2022",
        "03/03/2022 10:00:00.5",
        "03/03/2022 10:00:00 Z",
    ],
    "string": [
        "A",
        " padded ",
        '"a, b"',
        '"say \\"hi\\""',
        '"\\",\\""',
        "#1",
        "null",
        "商店",
        " ",
    ],
}
EXTRACTS = {
    "DEVICES": "devices.json",
    "CONTRACTS": "contracts.json",
    "ACCOUNTS": "accounts.json",
    "DEVDEL": "deletes.json",
}
UNCHANGED_TABLES = [
    "staging_manifest",
    "schema_files",
    "revised_schema_files",
    "lineitem",
    "orders",
    "customer",
    "nation",
]


def write_edge_case_tables(output_dir: Path, snapshot_dir: Path, seed: int) -> None:
    """Write the tables to ``output_dir``, reusing the schemas and control tables in ``snapshot_dir``."""
    rng = random.Random(seed)
    schema_files = pq.read_table(
        [
            snapshot_dir / "schema_files.parquet",
            snapshot_dir / "revised_schema_files.parquet",
        ]
    ).to_pylist()
    schemas = {row["file_name"]: row["schema_json"] for row in schema_files}
    tables = {
        **_generate_device_tables(rng),
        **_generate_account_tables(rng),
        "events": _generate_events(rng),
        "extract_lines": _generate_extract_lines(rng, schemas),
        "order_feed_lines": _lines(
            date(2022, 3, 4),
            "ORDERS_1.json",
            [_generate_order(rng) for _ in range(150)],
        ),
        "revised_extract_lines": _generate_revised_lines(rng, schemas),
        "port_range_updates": _generate_reissued_ranges(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(snapshot_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in UNCHANGED_TABLES:
        pq.write_table(
            pq.read_table(snapshot_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )


def _generate_rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _add_columns(rows: list[dict], extra_columns: list[dict]) -> list[dict]:
    return [row | extra for row, extra in zip(rows, extra_columns)]


def _assign_ids(rows: list[dict], id_column: str, ids: range) -> list[dict]:
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def _generate_device_tables(rng: random.Random) -> dict[str, list[dict]]:
    keys = {"co_id": CONTRACTS, "cd_seqno": [1, 1, 1, 1, 2, 3, 4, 5]}
    nullable_keys = {name: [*values, None] for name, values in keys.items()}
    attributes = {
        "cd_activ_date": DAYS,
        "cd_deactiv_date": DAYS + [None] * 3,
        "port_id": PORTS,
        "cd_sm_num": SERIALS,
    }
    attributes |= {
        "cd_status": STATUSES,
        "upd_timestamp": TIMES,
        "cd_userlastmod": USERS,
    }
    changes = _generate_rows(
        rng, 300, **nullable_keys, **attributes, load_date=list(RUN_ID_BY_LOAD_DATE)
    )
    flags = dict.fromkeys(["upd_cd_status", "upd_cd_deactiv_date", "action_flg"], ["I"])
    mirror_rows = _generate_rows(
        rng, 160, **keys, **attributes, **flags, file_id=RUN_IDS
    )
    mirror = _assign_ids(mirror_rows, "row_num", range(2**33, 2**34, 7))
    deletes = _generate_rows(
        rng,
        40,
        **nullable_keys,
        deleted_at=TIMES,
        del_reason=TEXTS,
        load_date=list(RUN_ID_BY_LOAD_DATE),
    )
    ranges = _generate_rows(
        rng,
        12,
        first_port=PORTS,
        last_port=PORTS,
        switch_code=TEXTS,
        retired_date=DAYS + [None] * 20,
    )
    return {
        "device_changes": _add_duplicates(
            rng,
            [
                {**row, "file_id": RUN_ID_BY_LOAD_DATE[row["load_date"]]}
                for row in changes
            ],
        ),
        "device_mirror": _add_duplicates(rng, mirror),
        "device_deletes": _add_duplicates(rng, deletes),
        "port_ranges": _assign_ids(ranges, "range_id", range(100)),
    }


def _generate_account_tables(rng: random.Random) -> dict[str, list[dict]]:
    customer_ids = [*range(-3, 60), None]
    plans = ["P1", "P2", "p1", "P3"]
    addresses = [
        None,
        *_generate_rows(rng, 8, street=TEXTS, city=TEXTS, postcode=["007", "", None]),
    ]
    accounts = _generate_rows(
        rng,
        60,
        parent_id=customer_ids,
        account_name=TEXTS,
        segment_name=["a", "A", "", None],
        credit_limit=AMOUNTS,
    )
    details = _generate_rows(rng, 60, opened_date=DAYS, notes=TEXTS, address=addresses)
    addons = [
        None,
        [],
        [None],
        [" ", ""],
        ["roam", " ROAM", "b", "B"],
        ["z", "é", "É", None, "a"],
    ]
    terms = {
        "term_months": [-1, 0, 1, 12, None],
        "sales_channel": ["web", "web", "Web", None],
        "discount_pct": AMOUNTS,
    }
    outcome = {
        "addons": addons,
        "complaint_count": [0, 9, None],
        "churned": [0, 1, 1, 2, None],
    }
    contracts = _generate_rows(
        rng,
        70,
        customer_id=customer_ids,
        plan_code=[*plans, None],
        co_signed_date=DAYS,
        **terms,
        **outcome,
    )
    keys = [
        {
            "source_system": system,
            "customer_id": customer_id,
            "file_id": rng.choice(RUN_IDS),
        }
        for system in ("BILLING", "CRM", "billing")
        for customer_id in rng.sample(range(70), 30)
    ]
    non_null_dates = [day for day in DAYS if day]
    periods = [
        {"plan_code": plan, "valid_from": day}
        for plan in plans[:3]
        for day in rng.sample(non_null_dates, 5)
    ]
    prices = _add_columns(
        periods,
        _generate_rows(
            rng, len(periods), valid_to=DAYS, monthly_fee=AMOUNTS, plan_family=TEXTS
        ),
    )
    return {
        "billing_accounts": _assign_ids(
            _add_columns(accounts, details), "customer_id", range(-1, 99)
        ),
        "service_contracts": _assign_ids(contracts, "co_id", range(-60, 99)),
        "account_keys": _assign_ids(keys, "account_key", range(2**35, 2**36, 3)),
        "rate_plans": prices,
    }


def _generate_events(rng: random.Random) -> list[dict]:
    timestamps = [datetime(2024, 1, 3, 23, 59, 59, 999_999), datetime(2024, 1, 4), None]
    values = [float("nan"), float("inf"), -1.5, None]
    keys = {"user_id": [*range(8), None], "event_type": ["a", "A", None]}
    return _generate_rows(
        rng, 120, **keys, ts=timestamps, event_id=[1, 2], value=values, props=USERS
    )


def _lines(load_date: date, file_name: str, texts: list[str]) -> list[dict]:
    lines = [
        {"load_date": load_date, "file_name": file_name, "line_text": text}
        for text in texts
    ]
    return _assign_ids(lines, "line_no", range(1, len(lines) + 1))


def _generate_extract_lines(rng: random.Random, schemas: dict[str, str]) -> list[dict]:
    lines = []
    for load_date in (date(2022, 3, 2), date(2022, 3, 3), date(2022, 3, 4)):
        for prefix, schema_file in EXTRACTS.items():
            fields = json.loads(schemas[schema_file])["fields"]
            header = ",".join(field["name"] for field in fields)
            base_name = f"{prefix}_{load_date:%Y%m%d}"
            for file_name in (
                f"{base_name}_1.csv",
                f"{base_name}_1.csv.resent",
                f"{base_name.lower()}_1.csv",
            ):
                records = [_generate_csv_record(rng, fields) for _ in range(15)]
                first_line = rng.choice([header, header.upper(), header + " ", "x", ""])
                lines += _lines(
                    load_date,
                    file_name,
                    [first_line, *records, "", " \t", header, records[0], ","],
                )
            lines += _lines(load_date, f"{base_name}_2.csv", [header])
    rng.shuffle(lines)
    return lines


def _generate_revised_lines(rng: random.Random, schemas: dict[str, str]) -> list[dict]:
    fields = json.loads(schemas["devices_v2.json"])["fields"]
    lines = []
    for file_name, first_line in (
        ("DEVICES_1.csv", "x"),
        ("DEVICES_2.csv", ""),
        ("devices_3.csv", "x"),
    ):
        lines += _lines(
            date(2022, 3, 5),
            file_name,
            [first_line, *(_generate_csv_record(rng, fields) for _ in range(25))],
        )
    return lines


def _generate_reissued_ranges(rng: random.Random) -> list[dict]:
    starts = [-90, -17, 0, 5, 17, 256, 5000, 2**40, 2**41, 2**41]
    ranges = [
        {"first_port": start, "last_port": start + rng.choice([-1, 0, 0, 9])}
        for start in starts
    ]
    ranges += [
        {"first_port": None, "last_port": 5},
        {"first_port": 5, "last_port": None},
    ]
    return _add_duplicates(rng, _assign_ids(ranges, "range_id", range(100)))


def _generate_csv_record(rng: random.Random, fields: list[dict]) -> str:
    values = [
        rng.choice([*FIELD_TEXTS[field["type"].partition("(")[0]], "", '""'])
        for field in fields
    ]
    return ",".join(
        rng.choice(
            [values] * 6 + [values[:-1], values[:2], [*values, ""], [*values, '"x,y"']]
        )
    )


def _generate_order(rng: random.Random) -> str:
    service = {
        "service_code": TEXTS,
        "qty": [1, -2, 2**31, 1.5, "two", True, None],
        "charge": [7.99, -1, 1e7, "free", None],
    }
    order = _generate_rows(
        rng,
        1,
        order_id=[1, 2, 3, 4, 2**63, "x", None],
        co_id=[7, "pending", [1], None],
        Order_Type=["ignored"],
        order_type=TEXTS,
        placed_at=[*FIELD_TEXTS["timestamp_ntz"], 5, None],
        services=[
            None,
            [],
            "none",
            [5, None, *_generate_rows(rng, 1, **service)],
            _generate_rows(rng, 3, **service),
        ],
        dealer=[None, {}, "D1", {"dealer_code": rng.choice(TEXTS), "channel": "web"}],
        params=[
            None,
            {},
            [],
            "x",
            {"memo": rng.choice(TEXTS), "Memo": "other", "a.b": None},
        ],
    )[0]
    sampled_fields = {
        name: value for name, value in order.items() if rng.random() < 0.9
    }
    text = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        text[:-1],
        text[:30],
        text + "]",
        text * 2,
        f"{text},1",
        f"[{text}]",
        "",
        " ",
        "7",
    ]
    return rng.choice([text] * 20 + [f" {text} ", *malformed_lines])
