"""Builders for test warehouse directories: one empty, one populated with edge cases.

All customers, amounts, memos and corrupted lines here are synthetic test data.
"""

from __future__ import annotations

import random
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cashtide.sources.warehouse import TABLE_SCHEMAS
from tests.support import HEADER, make_booking, to_money

FACT_TABLES = ("transactions", "inbox_lines", "past_predictions")

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
EDGE_CASE_TYPES = (
    "",
    " ",
    "NA",
    "NaN",
    "POS",
    "pos ",
    "pós",
    'a"b',
    "a,b",
    "a\\",
    "a\nb",
    "a\r\nb",
    "#",
)
EDGE_CASE_MEMOS = (
    "",
    " ",
    "é",
    "e\u0301",
    "\U0001f6d2",
    "\uffee",
    'say "hi"\n',
    "x" * 5000,
)

EDGE_CASE_FILES = {
    "plain.csv": [
        HEADER,
        "1,2016-08-01,wag,,1000",
        "1,2016-08-01,wag,,1000",
        "1,2016-07-31 23:59:59,pos,7.0,-0.5",
        '"2","2016-08-02","p""o,s","NA","007.10"',
        "900,2016-02-29,pos,-3,0",
        "901,NaN,pos,1,5",
        f"{LARGEST_ID},2016-08-03,tri,2147483647,9999999999999999.99",
        ",,,,",
        "3,2016-08-03,back\\,1,1",
        "3,2016-08-03,line\u2028end,1,1",
        "",
        " ",
        HEADER,
        HEADER,
        f"{LARGEST_ID + 1},2016-08-03,pos,1,1",
        "+1,2016-08-03,pos,1,1",
        " 1,2016-08-03,pos,1,1",
        "\u0661,2016-08-03,pos,1,1",
        "1.0,2016-08-03,pos,1,1",
        "1,2015-02-29,pos,1,1",
        "1,2016-8-3,pos,1,1",
        "1,2016-08-03 24:00:00,pos,1,1",
        "1,2016-08-03T10:00:00,pos,1,1",
        "1,2016-08-03,pos,2147483648,1",
        "1,2016-08-03,pos,1.00,1",
        "1,2016-08-03,pos,1,10000000000000000",
        "1,2016-08-03,pos,1,1.234",
        "1,2016-08-03,pos,1,1e3",
        "1,2016-08-03,pos,1,.5",
        "1,2016-08-03,pos,1,nan",
        "1,2016-08-03,pos,1,1\u0085",
        '1,2016-08-03,"pos,1,1',
        '1,2016-08-03,"pos"x,1,1',
        "1,2016-08-03,pos,1",
        "1,2016-08-03,pos,1,1,",
    ],
    "_dir/ä b+c%20*~=.csv": [
        f',"memo",{HEADER},user_id',
        f'0,"{"long, ""quoted"" " * 3000}",4,2016-08-09,atm,5,20,not-an-id',
    ],
    ".hidden": [",".join(reversed(HEADER.split(","))), "1.5,1,pos,2016-08-04,5"],
    "no_amount.csv": [
        "user_id,transaction_date,transaction_type,mcc_group",
        "1,2016-08-01,pos,1",
    ],
    "other_case.csv": [HEADER.upper(), "1,2016-08-01,pos,1,1"],
    "broken_header.csv": [f'{HEADER},"', "1,2016-08-01,pos,1,1,"],
    "blank_first_line.csv": ["", HEADER, "1,2016-08-01,pos,1,1"],
    "marked_header.csv": [f"\ufeff{HEADER}", "1,2016-08-01,pos,1,1"],
    "header_only.csv": [HEADER],
}


def write_warehouse(output_dir: Path, source_dir: str, **tables: list[tuple]) -> str:
    """Write the given tables; other fact tables are empty, and the rest are copied from `source_dir`."""
    for name, schema in TABLE_SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        if name in tables or name in FACT_TABLES:
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
        else:
            shutil.copyfile(Path(source_dir, path.name), path)
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build fact tables with nulls, duplicates, a skewed key, extreme values and malformed lines."""
    rng = random.Random(7)
    lines = [
        (name, *line)
        for name, file_lines in EDGE_CASE_FILES.items()
        for line in enumerate(file_lines, start=1)
    ]
    lines += [("headless.csv", 2, HEADER), ("headless.csv", 5, "1,2016-08-01,pos,1,1")]
    return {
        "transactions": _make_edge_case_transactions(rng),
        "inbox_lines": rng.sample(lines, len(lines)),
        "past_predictions": _make_edge_case_predictions(rng),
    }


def _make_edge_case_transactions(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    rows = []
    for _ in range(1500):
        booking_date = date(2015, 9, 1) + timedelta(days=rng.randrange(365))
        transaction_type = rng.choice(
            ["pos", "pos", "wag", "rfd", "hld", rng.choice(EDGE_CASE_TYPES)]
        )
        rows.append(
            (
                maybe_null(
                    rng.choice([1, rng.randrange(2, 30), rng.randrange(-40, 40)])
                ),
                maybe_null(booking_date),
                maybe_null(transaction_type),
                rng.choice([None, 1, 2, 10, 99, -1, 0]),
                maybe_null(
                    to_money(rng.choice([0, 5, rng.randrange(-9000, 200000) / 100]))
                ),
                rng.choice([None, *EDGE_CASE_MEMOS]),
                booking_date + timedelta(days=rng.choice([0, 0, 0, 5, 6, 40, 120])),
            )
        )
    months = [f"2016-0{month}" for month in range(1, 8)]
    return [
        *rows,
        *rows[:40],
        *(make_booking(101, month, "wag", amount="0.10") for month in months),
        *(
            make_booking(102, month, amount=amount)
            for month in months
            for amount in (7, -7)
        ),
        *(make_booking(103, month, None, amount=None) for month in months),
        make_booking(104, "2016-06", amount=5),
        make_booking(104, "2016-07", amount=-5),
        make_booking(105, None),
        make_booking(106, "2016-05", loaded="2016-08-02"),
        make_booking(106, "2016-06"),
        make_booking(107, "0001-01-01"),
        make_booking(107, "9999-12-31"),
        make_booking(LARGEST_ID, "2016-07", "wag", amount="123456789012.34"),
        make_booking(SMALLEST_ID, "1969-12-31", amount="-98765432109.87"),
    ]


def _make_edge_case_predictions(rng: random.Random) -> list[tuple]:
    def sample_estimates() -> list[float | None]:
        point_estimate = rng.choice([0.0, -100.0, rng.uniform(-50, 900)])
        return [
            point_estimate,
            *(
                rng.choice([None, 0.0, point_estimate + offset])
                for offset in (-80.0, 150.0)
            ),
        ]

    def sample_total():
        return to_money(rng.choice([0, 0, -100, 200, rng.randrange(-500, 90000) / 100]))

    march = datetime(2015, 3, 2, tzinfo=UTC)
    april = datetime(2015, 4, 2, tzinfo=UTC)
    runs = [(2, march), (3, april), (2, april + timedelta(microseconds=1))]
    rows = [
        (user_id, date(2015, month, 1), run_timestamp, user_id % 7 == 0)
        + (*sample_estimates(), *sample_estimates(), sample_total(), sample_total())
        for month, run_timestamp in runs
        for user_id in rng.sample(range(90), 60)
    ]
    single_user_run = (
        1,
        date(2015, 1, 1),
        datetime(2015, 2, 2, tzinfo=UTC),
        True,
        1.0,
        None,
        None,
    )
    return [
        *rows,
        *rows[:9],
        (*single_user_run, 2.0, 3.0, 1.0, to_money(1), to_money(2)),
    ]
