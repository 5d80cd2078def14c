"""Helpers for building small student record datasets for tests. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortspark.sources.schemas import SCHEMAS


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def append_to_extract(
    folder: Path | str, table_name: str, rows: Iterable[Mapping | tuple]
) -> str:
    """Append `rows` to an extract as a new file. Each row is a mapping by column or a tuple of leading columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    dict_rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    typed_rows = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in dict_rows
    ]
    extract_dir = Path(folder, f"{table_name}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    # Write to a name that Spark ignores, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), extract_dir / "_arriving")
    (extract_dir / "_arriving").rename(
        extract_dir / f"part-{len(list(extract_dir.glob('*.parquet')))}.parquet"
    )
    return str(extract_dir)


def code_row(list_name: str, value: str, **columns) -> dict:
    return {"list_name": list_name, "code": value, **columns}


def person(pidm: int, **columns) -> dict:
    return {"pidm": pidm, "id": f"S{pidm}", **columns}


def census_row(pidm: int, year: int, **columns) -> dict:
    """Build a census row for a degree-seeking undergraduate."""
    return {
        "id": f"S{pidm}",
        "census_year": year,
        "admit_code": "FT",
        "levl": "UG",
        **columns,
    }


CODES = [
    *(
        code_row("term", f"{year}30", start_date=f"{year}-08-15")
        for year in (1999, *range(2017, 2027))
    ),
    *(code_row("state", state) for state in ("OK", "TX", "ON")),
    code_row("nation", "ZZ", descr="UNKNOWN"),
    code_row("nation", "FR", descr="FRANCE"),
    code_row("program", "BIO", descr="Biology"),
    code_row("fund", "PELL", ftyp_code="GRNT"),
    code_row("fund", "MERIT", ftyp_code="SCHL"),
    code_row("fund", "DIRECT", ftyp_code="LOAN", fed_fund_id="STFD"),
    code_row("fund", "PARENT", ftyp_code="LOAN", fed_fund_id="PLUS"),
    code_row("fund", "PRIVATE", ftyp_code="LOAN", fed_fund_id=""),
    code_row("validation", "OK", active_ind="Y", valid_status="Y"),
    code_row("validation", "OLD", active_ind="N", valid_status="Y"),
]


def write_campus(folder: Path, **tables: Iterable) -> str:
    """Write all twelve extracts from `tables`. `code_lists` defaults to `CODES`, and the rest default to empty."""
    for name in SCHEMAS:
        append_to_extract(folder, name, {"code_lists": CODES, **tables}.get(name, []))
    return str(folder)


def generate_messy_tables(seed: int, n_persons: int = 150) -> dict[str, list]:
    """Generate dirty data with nulls, blanks, ties, duplicates and skew (one person has a third of all fact rows)."""
    rng = random.Random(seed)
    pidms = range(-3, n_persons)
    years = range(2021, 2026)

    def random_value(*values, edge_cases=()):
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < 0.12
            else rng.choice(values)
        )

    def random_str(*values, edge_cases=()):
        return random_value(
            *values, edge_cases=["", f" {values[0]}", values[0].lower(), *edge_cases]
        )

    def random_pidm():
        return 7 if rng.random() < 1 / 3 else random_value(*pidms, edge_cases=[10**12])

    def random_term(*suffixes):
        suffixes = suffixes or ("10", "28", "29", "30", "30", "32", "33", "39")
        codes = [f"{year}{suffix}" for year in years for suffix in suffixes]
        return random_str(*codes, edge_cases=["100000", "20233", "2023390", "é"])

    def random_timestamp():
        start = datetime(
            rng.choice(years), rng.choice([2, 5, 8, 9]), rng.choice([1, 15, 17, 21, 28])
        )
        offset = rng.choice(
            [
                timedelta(),
                timedelta(hours=12),
                timedelta(days=3),
                timedelta(microseconds=1),
            ]
        )
        return random_value(
            start + offset,
            edge_cases=[datetime(1969, 12, 31, 23), datetime(2023, 3, 12, 2, 30)],
        )

    def random_amount():
        return random_value(
            500, 1250.55, 3000, 0.01, edge_cases=[0, -20, 9_999_999_999.99]
        )

    def random_hours():
        return random_value(1, 3, 3, 4.5, 0.125, edge_cases=[0, -3])

    def generate_facts(rows_per_person: int, make_row) -> list:
        rows = [make_row() for _ in range(rows_per_person * n_persons)]
        return rows + rng.choices(rows, k=len(rows) // 10)

    def random_address():
        location = {
            "stat_code": random_str("OK", "TX", "ON", "WY", None),
            "natn_code": random_str("US", "FR"),
        }
        return random_value({"atyp": random_str("PR", "MA"), **location})

    def random_student_code():
        record_type, codes = rng.choice(
            [("dorm", ["CM", "A1", "Z9"]), ("validation", ["OK", "OK", "OLD"])] * 4
            + [("student_type", ["7", "1"]), ("attribute", ["BRID", "HON"])]
        )
        return (
            random_pidm(),
            random_str(record_type),
            random_term("30", "30", "31"),
            random_str(*codes),
            random_timestamp(),
        )

    races = "W A AI AS B F H HI I L M N P R U V X".split()
    levels = ("UG", "UG", "UG", "GR", "CD", "NA")
    aid_years = [f"{year % 100}{year % 100 + 1}" for year in years]
    gpas = ("3.5", " 2.75 ", "4.", ".5", "6", "+3", "0.49", "6.01", "-1", "88")
    malformed_gpas = [
        "---",
        "  ",
        "3,4",
        "NaN",
        "1e0",
        "3.5\n",
        "\t3",
        "３.５",
        ".",
        "B+",
        "3.5d",
    ]
    census = [
        (
            f"S{pidm}",
            year,
            random_str("FR", "SO"),
            rng.choice([random_term(), f"{year}30"]),
            random_hours(),
            random_str("BIO", "ART", "GONE"),
        )
        + (
            random_str(*levels),
            random_str("1", "4", "NA"),
            random_str("FT", "FT", "TR", "NA", edge_cases=["C", "DE", "N"]),
        )
        for pidm in [*pidms, "?"]
        for year in rng.sample([1999, 2003, *years, *years], 4)
    ]
    census = list({row[:2]: row for row in census}.values())
    return {
        "code_lists": [
            *(
                row
                for row in CODES
                if row["code"] not in ("202230", "202330", "199930")
            ),
            code_row("term", "199930"),
            code_row("term", "202230", start_date="2022-08-31"),
            code_row("term", "202330", start_date="2023-08-15T12:00"),
            code_row("term", "202331", start_date="2023-10-01"),
            code_row("program", "ART", descr=""),
            code_row("nation", "XX"),
        ],
        "persons": [
            (
                pidm,
                f"S{pidm}",
                random_str("Y", "Y", "Y", "PR", "N", "EN", "PP"),
                random_str("FR", "XX", "QQ", None),
                random_str("F", "M"),
            )
            + (
                random_value("2004-02-29", "2003-08-15", "2003-08-16"),
                random_str("Hispanic", "Unknown", "No", "No"),
            )
            + (
                random_str(*races, *["U"] * 9),
                random_str(*races),
                random_value([random_address() for _ in range(rng.randrange(4))]),
            )
            for pidm in pidms
        ],
        "census": census + census[:1] * (len(census) // 2) + rng.choices(census, k=20),
        "contacts": [
            (
                contact_id,
                random_str(
                    f"{rng.choice(pidms)}",
                    f" 00{random_pidm()} ",
                    edge_cases=["9" * 30, "+5", "5.0"],
                ),
                random_str("Yes", "No"),
            )
            for contact_id in range(n_persons)
        ],
        "aid_awards": generate_facts(
            20,
            lambda: (
                random_pidm(),
                random_str(*aid_years),
                random_term("30", "30", "31", "10"),
            )
            + (
                random_str("PELL", "MERIT", "DIRECT", "PARENT", "PRIVATE", "GONE"),
                random_amount(),
                random_amount(),
                random_timestamp(),
            ),
        ),
        "aid_applications": generate_facts(
            40,
            lambda: (
                random_pidm(),
                random_str("header", "income"),
                random_str(*aid_years),
                random_value(1, 2),
                random_str("EDE"),
                random_str("Y", "N"),
            )
            + (
                random_value(
                    0,
                    30_000,
                    30_000.01,
                    48_000,
                    75_000,
                    110_000,
                    110_000.01,
                    edge_cases=[-5],
                ),
            ),
        ),
        "school_records": generate_facts(
            3,
            lambda: (
                random_pidm(),
                random_str(*gpas, edge_cases=malformed_gpas),
                random_str("200001", "200002", "10000A"),
                random_timestamp(),
                random_timestamp(),
            ),
        ),
        "student_codes": generate_facts(20, random_student_code),
        "enrolment_status": generate_facts(
            30,
            lambda: (
                random_pidm(),
                random_term("30", "30", "31"),
                random_str("plain", "plain", "flagged"),
                random_timestamp(),
                random_str("Y", "Y", "N"),
            )
            + (random_timestamp(),),
        ),
        "degree_records": generate_facts(
            2, lambda: (random_pidm(), random_timestamp(), random_str("AW", "AC", "SO"))
        ),
        "term_gpa": generate_facts(
            12,
            lambda: (
                random_pidm(),
                random_str(*levels),
                random_str("I", "I", "T", "O"),
                random_term(),
                random_hours(),
                random_hours(),
                random_value(0, 9, 11.5),
            ),
        ),
        "registrations": generate_facts(
            30,
            lambda: (
                random_pidm(),
                random_term(),
                random_str("10001", "10002"),
                random_str(*levels),
                random_str("RE", "RE", "WF", "WP", "DD"),
            )
            + (random_str("1", "1", "1", "ADV"), random_hours(), random_timestamp()),
        ),
    }
