"""Builders for small test datasets. All names, places and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources import schemas
from tillhouse.sources.literals import create_literal_df
from tillhouse.warehouse.sales import StagedSales
from tillhouse.warehouse.staging import Staging

SCHEMAS = {
    "order_lines": schemas.ORDER_LINE,
    "order_changes": schemas.ORDER_CHANGE,
    "export_lines": schemas.EXPORT_LINE,
    "report_filters": schemas.REPORT_FILTER,
}
HEADER = ",".join(name.title() for name in schemas.LINE_COLUMNS)
# Daylight saving time starts one day later in the test session's time zone.
FEED_START = datetime(2025, 3, 8, 2, 30)


def line(row_id: int, **overrides) -> dict:
    """Build an order line by applying overrides to defaults that pass every data quality check."""
    defaults = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": date(2023, 1, 10),
        "ship_date": date(2023, 1, 12),
        "ship_mode": "First Class",
        "customer_id": "C1",
        "customer_name": "Ada Quill",
        "segment": "Consumer",
        "country": "Norland",
        "city": "Eastby",
        "state": "Fenshire",
        "postal_code": "02149",
        "region": "East",
        "product_id": "P1",
        "category": "Stationery",
        "sub_category": "Pens",
        "product_name": "Plain Pen",
        "sales": 10.0,
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_change(
    change_id: int, row_id: int, hour: float = 0, is_deleted: bool = False, **overrides
) -> dict:
    timestamp = FEED_START + timedelta(hours=hour)
    metadata = {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_deleted": is_deleted,
    }
    return metadata | line(row_id, **overrides)


def make_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark, [tuple(row.values()) for row in rows], schemas.ORDER_LINE
    )


def make_staged_sales(spark: SparkSession, *rows: dict) -> StagedSales:
    """Build a StagedSales from order lines that are already staged."""
    return StagedSales(Staging(make_lines_df(spark, rows)))


def make_changes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark, [tuple(row.values()) for row in rows], schemas.ORDER_CHANGE
    )


def record(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize an order line as a CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table in SCHEMAS to `data_dir` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, refunds, padding, conflicting duplicates, late changes and skewed keys."""
    rng = random.Random(seed)
    lines = [
        _make_edge_case_line(rng, rng.choice([row_id, row_id, -row_id, row_id << 33]))
        for row_id in range(700)
    ]
    lines += [lines[0]] * 200 + [
        _make_conflicting_duplicate(rng, rng.choice(lines[:150])) for _ in range(200)
    ]
    rng.shuffle(lines)
    return {
        "order_lines": lines,
        "order_changes": _make_edge_case_changes(
            rng, [row["row_id"] for row in lines[:80]]
        ),
        "export_lines": _make_edge_case_files(rng),
        "report_filters": _make_edge_case_filters(rng),
    }


def _make_edge_case_line(rng: random.Random, row_id: int, members: int = 40) -> dict:
    def sample_skewed_key(cardinality: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    def add_noise(name: str) -> str:
        return rng.choice(
            [name] * 8 + [f" {name}", f"{name}  ", f"{name}\t", name.upper(), "  ", ""]
        )

    customer = sample_skewed_key(members)
    product = sample_skewed_key(members)
    base_date = rng.choice(
        [date(2022, 12, 28), date(2023, 3, 1), date(2023, 12, 27), date(2024, 2, 6)]
    )
    order_date = base_date + timedelta(days=rng.randrange(9))
    words = [
        "Élan",
        "slim",
        "grey",
        'pen,"A"',
        "box",
        "of",
        "ten",
        "A\\B",
        "new",
        "mk2",
        "𝔸",
        "ﬁne",
    ]
    row = line(
        row_id,
        order_id=f"O{sample_skewed_key(150)}",
        order_date=order_date,
        ship_date=order_date + timedelta(days=rng.choice([-2, 0, 0, 1, 3, 5, 40])),
        ship_mode=rng.choice(["Same Day", "First Class"] * 6 + ["Freight", ""]),
        customer_id=f"{'Cc𝔸ﬁ'[customer % 4]}{customer}",
        customer_name=add_noise(f"Zoë {(customer + rng.randrange(2)) // 2}"),
        segment=rng.choice(["Consumer", "Corporate"] * 8 + ["Home Office", "consumer"]),
        country=rng.choice(["Norland", "Ösel"]),
        city=rng.choice(["Eastby", "eastby", "Åby"]),
        state=rng.choice(["Fenshire", "Moor"]),
        postal_code=rng.choice(["02149", "2149", "7", "", "123456", "12A", "١٢", None]),
        region=rng.choice(["East", "West", "Central"] * 4 + [" East", "west"]),
        product_id=f"P{product}",
        category=[
            None,
            "Stationery",
            "Electronics",
            rng.choice(["Furnishings", "Breakroom"]),
        ][-product % 7 % 4 - 2],
        sub_category=rng.choice(["Pens", "pens", "Desks", "Décor", "Mugs"]),
        product_name=rng.choice([str.lower, add_noise])(
            " ".join(words[product % 3 :][: 3 + product // 4])
        ),
        sales=rng.choice(
            [
                0.0,
                -0.0,
                0.1,
                0.2,
                -0.3,
                1.005,
                2.0,
                2.0,
                10.0,
                -10.0,
                40.0,
                40.01,
                999.99,
            ]
        ),
    )
    return {
        name: None if name != "row_id" and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _make_conflicting_duplicate(rng: random.Random, row: dict) -> dict:
    other = _make_edge_case_line(rng, row["row_id"])
    return row | {name: other[name] for name in rng.sample(list(row), 2)}


def _make_edge_case_changes(rng: random.Random, existing_ids: list[int]) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(200_000), 300):
        row = _make_edge_case_line(
            rng,
            rng.choice([*existing_ids, *range(70_000, 70_060), *[70_000] * 50]),
            members=50,
        )
        row |= rng.choice(
            [
                {},
                {"ship_date": None},
                {"ship_date": None},
                {"order_date": date(2024, 5, 5)},
            ]
        )
        changed_at = FEED_START + timedelta(
            hours=rng.choice([0, 24, 168, 169, 192, 400, rng.uniform(0, 400)])
        )
        received_at = changed_at + timedelta(
            seconds=rng.choice([-1.5, 0, 0.5, 600, 600.001, 200_000])
        )
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        changes.append(metadata | {"is_deleted": rng.random() < 0.15} | row)
    changes += rng.choices(changes, k=60)
    rng.shuffle(changes)
    return changes


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    corruptions = [
        {"row_id": ""},
        {"row_id": " 7"},
        {"row_id": "-7"},
        {"row_id": "1" * 19},
        {"order_date": "31/02/2023"},
        {"ship_date": "2023-1-5"},
        {"order_date": "29/02/2024"},
        {"sales": "$12.50"},
        {"sales": "1e3"},
        {"sales": "12."},
    ]
    rows = []
    for name, quoting, error_rate in (
        ("a.csv", csv.QUOTE_MINIMAL, 0.3),
        ("b,c.csv", csv.QUOTE_ALL, 0.03),
    ):
        texts = [HEADER if name == "a.csv" else record(line(999))]
        for _ in range(150):
            row = _make_edge_case_line(rng, rng.randrange(100) * 1_500)
            text = record(
                row | rng.choice(corruptions) if rng.random() < error_rate else row,
                quoting,
            )
            malformed = [
                text[:40],
                text + ",",
                text + '"',
                "",
                " ",
                "\f",
                HEADER,
                text.replace("O", 'O"', 1),
            ]
            texts.append(rng.choice(malformed) if rng.random() < error_rate else text)
        rows += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, 1)
        ]
    return [{"line_id": line_id} | row for line_id, row in enumerate(rows)]


def _make_edge_case_filters(rng: random.Random) -> list[dict]:
    def sample_filter_values(values: list) -> list | None:
        return rng.choice([None, [], *[rng.choices(values, k=4) for _ in range(12)]])

    return [
        {
            "filter_id": filter_id,
            "filter_name": "View",
            "start_date": rng.choice(
                [None, date(2024, 1, 2), *[date(2022, 12, 30), date(2023, 3, 3)] * 4]
            ),
            "end_date": rng.choice(
                [None, date(2023, 3, 3), *[date(2024, 1, 1), date(2024, 2, 9)] * 4]
            ),
            "regions": sample_filter_values(
                ["East", "West", "Central", "west", None, "East') or 1=1 --"]
            ),
            "categories": sample_filter_values(
                ["Stationery", "Electronics", "Furnishings", None]
            ),
        }
        for filter_id in [*range(-3, 70), 1 << 62, -(1 << 63)]
    ]
