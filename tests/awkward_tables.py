"""Generators for small datasets dense in edge cases. All values, including the malformed ones, are synthetic."""

import csv
import io
import math
import random
import shutil
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schemas import (
    CARD_COMPONENTS,
    LOWER_BOUND,
    PURCHASE_VALUE_TYPES,
    TABLE_SCHEMAS,
    UPPER_BOUND,
)
from riskloom.sources.landing import LAYOUTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
MODEL_TABLES = ("model_inputs", "model_nodes")

EDGE_CASE_STRINGS = (
    "Search",
    " search",
    "search ",
    'a, "b"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "e\u0301",
    "é",
    "～",
    "🦊",
    "${x}'",
)
NULL_VALUES = (None, "", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
MALFORMED_VALUES = {
    "double": (
        "18f",
        "inf",
        "-Infinity",
        "12,50",
        "$3",
        "1e999",
        "0x1F",
        "1d",
        "٣",
        "4\n",
        "\t4",
        "1_0",
        ".",
    ),
    "bigint": ("9223372036854775808", "7.0", "1e3", "+", "12L"),
    "timestamp_ntz": (
        "2025-02-30 10:00:00",
        "2025-03-01",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:00Z",
        "2025-3-1 10:00:00",
    ),
    "int": ("2", "0.5", "true", "-1"),
}
IP_ADDRESS_STRINGS = (
    "10.0.0.1",
    " 256.0.0.0 ",
    "-1.+2.003.4",
    "10.2.3",
    "1.2.3.4.5",
    "549755813888.0.0.0",
    "1..2.3",
)
# Intervals at and just past the thresholds of the time-based rules.
TIME_STEPS = (
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(minutes=7),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
)
# The first falls in New York's daylight saving gap; the second is exactly 60 days after the following day.
START_TIMES = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 9, 2, 30),
    datetime(2025, 9, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 45),
)


def write_edge_case_tables(output_dir: Path, models_from: Path, seed: int = 7) -> str:
    """Write all tables with skew, duplicates, nulls, ties and boundary values for every rule."""
    rng = random.Random(seed)
    purchases = _generate_purchases(rng)
    cards = _generate_card_transactions(rng)
    ranges = _generate_ip_ranges(rng)
    feed = [_to_csv_cells(rng, row, PURCHASE_VALUE_TYPES) for row in purchases]
    tables = {
        "purchases": purchases,
        "purchase_feed": feed,
        "card_payments": cards,
        "ip_ranges": ranges,
        "csv_lines": _generate_csv_lines(
            rng, {"purchases": purchases, "cards": cards, "ranges": ranges}
        ),
        "score_log": _generate_score_log(rng, purchases),
    }
    return _write(output_dir, tables, models_from)


def write_empty_tables(output_dir: Path, models_from: Path) -> str:
    """Copy the deployed model tables and write all other tables with zero rows."""
    return _write(
        output_dir,
        {name: [] for name in TABLE_SCHEMAS if name not in MODEL_TABLES},
        models_from,
    )


def _write(output_dir: Path, tables: dict[str, list[dict]], models_from: Path) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        # Arrow's column statistics exclude NaN, which would make DuckDB assume that the column contains none.
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    for name in MODEL_TABLES:
        shutil.copyfile(models_from / f"{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


def _add_nulls_and_duplicates(
    rng: random.Random, rows: list[dict], gap_share: float
) -> list[dict]:
    """Inject nulls, NaNs, duplicates and one heavily duplicated row, then assign random, possibly negative, row IDs."""
    for row in rows[1:]:
        for name, value in row.items():
            if name != "class" and rng.random() < gap_share:
                row[name] = (
                    rng.choice([None, math.nan]) if isinstance(value, float) else None
                )
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    row_ids = rng.sample(range(-1_000, 100_000), len(rows))
    return [
        {"row_id": row_id, **row} for row_id, row in zip(row_ids, rows, strict=True)
    ]


def _generate_purchases(rng: random.Random) -> list[dict]:
    def make_purchase() -> dict:
        user_id = rng.choice(
            [
                1,
                rng.randrange(2, 12),
                rng.randrange(100, 260),
                2**62 + rng.randrange(40),
            ]
        )
        purchase_time = rng.choice(START_TIMES) + rng.choice(
            TIME_STEPS
        ) * rng.randrange(3)
        return {
            "user_id": user_id,
            "signup_time": purchase_time
            - rng.choice(
                [
                    *TIME_STEPS,
                    timedelta(days=-2),
                    timedelta(seconds=rng.randrange(10**7)),
                ]
            ),
            "purchase_time": purchase_time,
            "purchase_value": rng.choice(
                [0.0, 20.0, 0.1 + 0.2, round(rng.lognormvariate(3, 1), 2), 4_000.0]
            ),
            "device_id": (
                rng.choice(["hot", "hot", "Hot", "hot "])
                if user_id < 12
                else f"d{user_id + rng.randrange(2)}"
            ),
            "source": rng.choice(
                ["search", "banner", "typed_in", rng.choice(EDGE_CASE_STRINGS)]
            ),
            "browser": (
                "Late"
                if purchase_time.month == 11 and rng.random() < 0.5
                else rng.choice(["Kelvane", "Lumora", "Orvix"] * 5 + ["NA", "", "nan"])
            ),
            "sex": rng.choice("FM"),
            "age": float(rng.randrange(10, 71)),
            "ip_address": rng.choice(
                [rng.uniform(0, 400_000)] * 3
                + [50.9, 15.0, 150.0, 3e9, -0.5, -70.2, 6e9, 1e19]
            ),
            "class": int(rng.random() < 0.2),
        }

    return _add_nulls_and_duplicates(
        rng, [make_purchase() for _ in range(900)], gap_share=0.02
    )


def _generate_card_transactions(rng: random.Random) -> list[dict]:
    def make_transaction() -> dict:
        label = int(rng.random() < 0.15)
        components = {
            name: round(rng.gauss(3 * label / index, 1), 3)
            for index, name in enumerate(CARD_COMPONENTS, 1)
        }
        constant_and_offset_components = {"v27": 0.1, "v28": 1e4 + components["v28"]}
        amount = rng.choice([0.0, 9.99, round(rng.lognormvariate(3, 2), 2)])
        return {
            "time_s": float(rng.randrange(172_800)),
            **components,
            **constant_and_offset_components,
            "amount": amount,
            "class": label,
        }

    return _add_nulls_and_duplicates(
        rng, [make_transaction() for _ in range(300)], gap_share=0.004
    )


def _generate_ip_ranges(rng: random.Random) -> list[dict]:
    countries = (
        "Cevomia",
        "Ulmomia",
        "Île d'Oskanthe",
        "Wyrenor, Republic of",
        "NA",
        "Unknown",
        None,
    )
    starts = [
        rng.randrange(1_000, 400_000, 500) + rng.choice([0, 0.5]) for _ in range(120)
    ]
    ranges = [
        (
            start,
            start + rng.choice([-5, 0, 900.5, 9_000, 200_000]),
            rng.choice(countries),
        )
        for start in starts
    ]
    ranges += [
        (0, 100, "Outer"),
        (10, 20, "Inner"),
        (150, 150, "～"),
        (150, 150, "🦊"),
        (150, 150, None),
        (-1e30, -60, "Below"),
    ]
    ranges += [
        (2e9, 5e9, "Wide"),
        (5.5e9, 1e300, "Above"),
        (None, 5, "Gap"),
        (7, math.nan, "Gap"),
        (math.nan, 9, None),
    ]
    return [
        dict(zip((LOWER_BOUND, UPPER_BOUND, "country"), entry, strict=True))
        for entry in ranges + ranges[:30]
    ]


def _to_csv_cells(rng: random.Random, row: dict, column_types: dict) -> dict:
    def format_cell(name: str, dtype: str) -> str | None:
        value = row[name]
        if value is None or value != value:
            return rng.choice(NULL_VALUES)
        if dtype == "string":
            return value
        if rng.random() < 0.15 / len(column_types):
            return rng.choice(MALFORMED_VALUES[dtype])
        if name == "ip_address" and rng.random() < 0.05:
            return rng.choice(IP_ADDRESS_STRINGS)
        alternate_format = (
            value.isoformat()
            if dtype == "timestamp_ntz"
            else f"+{value}" if dtype == "bigint" else f"{value:.17e}"
        )
        return rng.choice([str(value), f" {value}  ", alternate_format])

    return {
        **row,
        **{name: format_cell(name, dtype) for name, dtype in column_types.items()},
    }


def _generate_csv_lines(
    rng: random.Random, rows_by_dataset: dict[str, list[dict]]
) -> list[dict]:
    def format_line(cells: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [(cell or "").replace("\n", "|").replace("\r", "|") for cell in cells]
        )
        return buffer.getvalue()

    files = {
        ("cards", "blank.csv"): ["", None],
        ("notes", "other.csv"): ["a,b", "1,2", "3"],
        ("ranges", "bare.csv"): ["country"],
    }
    for dataset, rows in rows_by_dataset.items():
        layout = LAYOUTS[dataset]
        for index, quoting in enumerate(
            (csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
        ):
            columns = [
                *zip(layout.types, layout.header_names, strict=True),
                ("note", 'a "long", note'),
            ][index // 2 :]
            rng.shuffle(columns)
            lines = [None, format_line([header for _, header in columns], quoting)]
            for row in rng.choices(rows, k=120):
                cells = {
                    **_to_csv_cells(rng, row, layout.types),
                    "note": rng.choice(["", '",' * 3_000, "x\\"]),
                }
                record = format_line([cells[name] for name, _ in columns], quoting)
                lines.append(rng.choice([record] * 20 + [record + ",", "1,2", "", " "]))
            files[dataset, f"{dataset}_{index}.csv"] = lines
    line_ids = count(5, 3)
    line_rows = [
        {
            "line_id": next(line_ids),
            "dataset": dataset,
            "file_name": file_name,
            "line": line,
        }
        for (dataset, file_name), lines in files.items()
        for line in lines
    ]
    return rng.sample(line_rows, len(line_rows))


def _generate_score_log(rng: random.Random, purchases: list[dict]) -> list[dict]:
    row_ids = (
        [row["row_id"] for row in purchases[:300]]
        + [purchases[0]["row_id"]] * 100
        + [10**9]
    )

    def make_log_entry(model_name: str) -> dict:
        label = {"no fraud": 0, "all fraud": 1, "unsettled": None}.get(
            model_name, rng.choice([0, 0, 0, 1, None])
        )
        score = min(1.0, max(0.0, rng.gauss(0.3 + 0.4 * (label or 0), 0.2)))
        logged_score = {
            "ties": round(score, 1),
            "tiny": score * 1e-12,
            "no scores": None,
        }.get(model_name, score)
        return {
            "model_name": model_name,
            "row_id": rng.choice(row_ids),
            "fold": rng.randrange(5),
            "label": label,
            "prediction": int(score > 0.5),
            "score": rng.choice([logged_score] * 30 + [None, math.nan]),
        }

    names = ["fine", "Fine", "ties", "tiny", "no scores"] * 200 + [
        "no fraud",
        "all fraud",
        "unsettled",
        "few",
    ] * 8
    return [
        {"score_id": score_id, **make_log_entry(name)}
        for score_id, name in zip(
            rng.sample(range(10**6), len(names)), names, strict=True
        )
    ]
