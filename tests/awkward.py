"""Generate a full set of small test input tables. All data, including corruption, is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import HEADER, clean_row, csv_bytes, raw_row
from tillsift.retail.segmentation import CENTROID_SCHEMA, MODEL_SCHEMA
from tillsift.retail.tables import (
    CLEAN,
    FEED_SCHEMA,
    FILES_SCHEMA,
    RAW,
    REJECTED,
    SEGMENTS,
)

CATEGORIES = [
    "Garden",
    "garden",
    "Th\u00e9",
    "The\u0301",
    "It's \\ $1",
    "\uff21",
    "\U0001f600",
]

_MISSING_VALUES = [
    None,
    "",
    " ",
    "\u00a0\t",
    "NULL",
    " NULL\r\n",
    "null",
    "\u200b",
    "x" * 3000,
]
_DIRTY_VALUES = {
    "transaction_id": [
        " T1",
        "T1\u3000",
        "t1",
        "T0007",
        "T" + "9" * 18,
        "T" + "1" * 19,
        "T70000",
    ],
    "customer_id": [" C1 ", "c1"],
    "signup_date": [
        "0001-01-01",
        "0000-01-01",
        "2024-3-1",
        "2031-01-01",
        "2024-03",
        "1500-02-29",
    ],
    "purchase_date": [
        "9999-12-31",
        "2023-02-29",
        "2024-02-29\n",
        "2024-03-09T10",
        "12024-01-01",
    ],
    "amount": [
        "0",
        "-0.0",
        "-7.5",
        "+3.",
        ".5e1",
        "4e-10",
        "0.0000000005",
        "1e29",
        "1,5",
        "NaN",
    ],
    "item_category": ["\tGarden ", 'Say "when", please'],
    "is_returned": ["true", " fAlSe", "yes", "1", "fal\u017fe"],
}
_RECORD = b"T9,C1,NULL,2024-03-09,1.00,Garden,TRUE"

EDGE_CASE_FILES = [
    None,
    b"",
    b"\n",
    b"\r",
    HEADER,
    HEADER + b"\r",
    HEADER + b"\r\r\n" + _RECORD,
    b"\n" + HEADER + b"\n" + _RECORD,
    b"\xef\xbb\xbf" + HEADER + b"\n" + _RECORD,
    HEADER.upper() + b"\n" + _RECORD,
    HEADER + b",extra\n" + _RECORD,
    HEADER + b"\r\n\r\n\n" + _RECORD + b"\r\n" + _RECORD + b"\r",
    HEADER + b"\n" + HEADER + b"\n" + _RECORD + b"\r\r\n",
    HEADER + b'\n,"",NULL," a,b ","""",\\,"x""y"\n,,,,,,\n',
    HEADER
    + b"\nT\xc3\xa9,\x00,a\rb,\xe2\x80\xa8,\xc2\x85,\xf0\x9f\x98\x80,\xef\xbf\xbd\n",
    HEADER + b"\n" + _RECORD + b"\n\n" + _RECORD + b",\n" + _RECORD[:9],
    HEADER
    + b"\n\xc3\xa9"
    + _RECORD
    + b"\n\xe9"
    + _RECORD
    + b"\n\xed\xa0\x80"
    + _RECORD,
    HEADER + b'\na"b,,,,,,\n"a"b,,,,,,\n "a",,,,,,\n',
    HEADER + b'\n"a\nb",,,,,,\n',
    HEADER + b"\n \n",
]


def write_edge_case_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write the tables as Parquet and return the directory. Model tables are always populated."""
    rng = Random(11)
    clean_rows = [_random_clean_row(rng, i) for i in range(240)]
    legacy_clean = _corrupt_rows(rng, clean_rows[:80])
    legacy_segments = [
        row | {"cluster_id": rng.choice([3, 5, 8, 9, 77])} for row in legacy_clean
    ]
    legacy_raw = [
        *map(_to_raw_row, clean_rows[:80]),
        *(_random_raw_row(rng) for _ in range(80)),
    ]
    extract = [_to_raw_row(row) for row in clean_rows] + [raw_row("T900", amount="-1")]
    landing_contents = [
        *EDGE_CASE_FILES,
        *rng.choices(EDGE_CASE_FILES, k=12),
        csv_bytes(*extract),
    ]

    transaction_tables = {
        "raw_transactions": (
            RAW.schema,
            _add_duplicates(rng, [_random_raw_row(rng) for _ in range(700)]),
        ),
        "cleaned_transactions": (CLEAN.schema, clean_rows),
        "transaction_feed": (
            FEED_SCHEMA,
            _add_duplicates(rng, [_random_feed_row(rng, n) for n in range(500)]),
        ),
        "legacy_raw": (RAW.schema, _corrupt_rows(rng, legacy_raw)),
        "legacy_cleaned": (CLEAN.schema, legacy_clean),
        "legacy_rejected": (
            REJECTED.schema,
            _corrupt_rows(rng, _make_rejected_rows(rng, legacy_raw[75:])),
        ),
        "legacy_segments": (SEGMENTS.schema, _corrupt_rows(rng, legacy_segments)),
        "landing_files": (FILES_SCHEMA, _files(rng, landing_contents)),
    }
    tables = {
        name: (schema, rows * with_rows)
        for name, (schema, rows) in transaction_tables.items()
    }
    extract *= with_rows
    snapshot = _files(
        rng, [csv_bytes(*extract[:200]), csv_bytes(*extract[200:]), HEADER]
    )
    tables["snapshot_files"] = FILES_SCHEMA[::2], snapshot
    tables["segment_models"] = MODEL_SCHEMA, [_model(version) for version in (7, 2, 4)]
    tables["model_centroids"] = CENTROID_SCHEMA[:4], _centroids(rng, (7, 2, 4))
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_clean_row(rng: Random, index: int) -> dict:
    purchase_date = date(2024, 1, 1) + timedelta(
        days=rng.choice([0, 5, 30, 31, 59, 60, 60, 60, 75])
    )
    signup_missing = rng.random() < 0.2
    is_returned_missing = rng.random() < 0.2
    return clean_row(
        f"T{index}",
        customer_id=rng.choice(["C0", f"C{rng.randrange(40)}", f"C{index}"]),
        signup_date=purchase_date
        - timedelta(days=0 if signup_missing else rng.choice([0, 3, 400, 9000])),
        purchase_date=purchase_date,
        amount=rng.choice(
            ["7.5", "0.005", f"{rng.uniform(1, 90):.9f}", f"{index + 1}"]
        ),
        item_category=rng.choice(CATEGORIES),
        is_returned=not is_returned_missing and rng.random() < 0.3,
        signup_date_was_missing=signup_missing,
        is_returned_was_missing=is_returned_missing,
    )


def _to_raw_row(clean: dict) -> dict:
    raw = {name: str(clean[name]) for name in RAW.schema.names}
    raw["is_returned"] = raw["is_returned"].upper()
    return raw | {name: "NULL" for name in raw if clean.get(f"{name}_was_missing")}


def _random_raw_row(rng: Random) -> dict:
    row = _to_raw_row(
        _random_clean_row(rng, rng.choice([1, rng.randrange(400), rng.randrange(400)]))
    )
    for column in rng.sample(list(row), rng.choice([0, 0, 1, 1, 2, 7])):
        row[column] = rng.choice(rng.choice([_MISSING_VALUES, _DIRTY_VALUES[column]]))
    return row


def _random_feed_row(rng: Random, record_id: int) -> dict:
    offset = timedelta(days=rng.randrange(3), microseconds=rng.choice([-1, 0, 1]))
    metadata = {
        "source_file": f"drop{record_id % 7}",
        "ingested_at": datetime(2024, 3, 1) + offset,
    }
    return {"record_id": record_id - 3, **metadata, **_random_raw_row(rng)}


def _make_rejected_rows(rng: Random, rows: list[dict]) -> list[dict]:
    reason_lists = [
        None,
        [],
        [None],
        ["amount_missing"],
        ["amount_missing", None, "amount_missing"],
    ]
    return [
        row
        | {
            f"{name}_was_missing": row[name] == "NULL"
            for name in ("signup_date", "is_returned")
        }
        | {"rejection_reasons": rng.choice(reason_lists)}
        for row in rows
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
    return rng.sample(rows, len(rows))


def _corrupt_rows(rng: Random, rows: list[dict]) -> list[dict]:
    sampled_rows = [dict(row) for row in rows if rng.random() < 0.95]
    for row in rng.sample(sampled_rows, len(sampled_rows) // 3):
        column = rng.choice(list(row))
        row[column] = rng.choice([None, rng.choice(rows)[column]])
        if isinstance(row[column], Decimal):
            row[column] *= rng.choice([-1, 0, 1])
    return _add_duplicates(rng, [*sampled_rows, dict.fromkeys(rows[0])])


def _files(rng: Random, contents: list[bytes | None]) -> list[dict]:
    return [
        {
            "file_name": f"{rng.randrange(100)}-{index}.csv",
            "received_at": datetime(2024, 3, rng.randint(1, 4)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _model(version: int) -> dict:
    return {
        "model_version": version,
        "trained_at": datetime(2022, 12 - version, 1),
        "features": ["item_category", "amount"],
        "amount_mean": 30.0 + version,
        "amount_stddev": 45.0 - version,
    }


def _centroids(rng: Random, versions: tuple[int, ...]) -> list[dict]:
    return [
        {
            "model_version": version,
            "centroid_id": centroid_id,
            "amount_z": rng.uniform(-1, 2),
            "category_weights": [
                {"category": category, "weight": rng.random() / 2}
                for category in rng.sample(CATEGORIES[: version - 1], version - 1)
            ],
        }
        for version in versions
        for centroid_id in (9, 3, 8, 5)
    ]
