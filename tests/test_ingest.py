"""Tests for CSV ingestion. The invalid records are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.samples import HEADER, line, record
from tillhouse.ingest.deliveries import REJECTED_TABLE, ingest_folder
from tillhouse.ingest.headers import REJECTED_FILES_TABLE, ingest_by_header


def write_landing_file(tmp_path, text):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    (landing_dir / "orders.csv").write_bytes(text.encode())
    return str(landing_dir)


@pytest.mark.parametrize("ingest", [ingest_folder, ingest_by_header])
def test_arbitrary_text_round_trips(warehouse, tmp_path, configure, ingest):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices("\",\\ \t\r\0#'é𝔸a  ", k=rng.randrange(6))) or None

    rows = [
        line(
            index,
            order_id=random_text(),
            city=random_text(),
            product_name=random_text(),
        )
        for index in range(1_500)
    ]
    rows.append(line(1_500, product_name='a "b", ' * 20_000))
    records = [
        record(row, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])) for row in rows
    ]
    accepted_df = ingest(
        write_landing_file(tmp_path, "\n".join([HEADER, *records])),
        warehouse,
        line_break="\n",
    )
    assert_same_rows(accepted_df.drop("file_name"), [row.values() for row in rows])
    assert warehouse.read(REJECTED_TABLE).isEmpty()


def test_invalid_records_are_rejected_without_affecting_adjacent_records(
    warehouse, tmp_path
):
    invalid_records = [
        ("malformed", record(line(1)).replace("Plain Pen", '"Plain Pen')),
        ("malformed", record(line(2)) + ",extra"),
        ("blank", ""),
        ("bad_row_id", record(line("#REF!"))),
        ("bad_row_id", record(line("٣"))),
        ("bad_row_id", HEADER),
        ("bad_date", record(line(3, ship_date="31/02/2023"))),
        ("bad_date", record(line(4, order_date="2023-01-10 "))),
        ("bad_sales", record(line(5, sales="NaN"))),
    ]
    valid_record = record(line(6, order_date="02/01/2023"))
    csv_lines = [
        "﻿" + HEADER.replace("_", " "),
        *[
            text
            for _, invalid_record in invalid_records
            for text in (invalid_record, valid_record)
        ],
    ]
    accepted_df = ingest_folder(
        write_landing_file(tmp_path, "\r\n".join(csv_lines)), warehouse
    )

    assert_same_rows(
        accepted_df,
        [line(6, order_date=date(2023, 1, 2)).values()] * len(invalid_records),
    )
    rejected_df = warehouse.read(REJECTED_TABLE).filter("file_name = 'orders.csv'")
    assert_same_rows(rejected_df.select("reason", "line_text"), invalid_records)


def test_columns_are_mapped_by_header_name_per_file(warehouse, tmp_path):
    reversed_row = dict(reversed(line(2, product_name='Pen, "big"').items()))
    files = {
        "plain + odd%.csv": [
            "\ufeff" + HEADER,
            record(line(1)),
            HEADER,
            record(line(1)) + ",extra",
        ],
        "old/backwards.csv": [
            f'note,{",".join(reversed_row).upper()}," City "',
            f",{record(reversed_row)},Elsewhere",
        ],
        "swapped.csv": [HEADER.replace("City,State", '" state",city'), record(line(3))],
        "lacking.csv": [HEADER.replace("Region", "Area"), record(line(4))],
        "broken.csv": [HEADER + '"', record(line(5))],
    }
    for name, csv_lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(csv_lines), "utf-8")

    accepted_df = ingest_by_header(str(tmp_path / "in"), warehouse)
    expected_lines = [
        line(1),
        line(2, product_name='Pen, "big"'),
        line(3, city="Fenshire", state="Eastby"),
    ]
    assert_same_rows(
        accepted_df, [(name, *row.values()) for name, row in zip(files, expected_lines)]
    )
    rejected_files = [
        ("lacking.csv", ["region"], False),
        ("broken.csv", list(line(0)), True),
    ]
    assert_same_rows(warehouse.read(REJECTED_FILES_TABLE), rejected_files)
    rejected_records = [
        ("plain + odd%.csv", "bad_row_id"),
        ("plain + odd%.csv", "malformed"),
    ]
    rejected_records += [(name, "refused_file") for name, *_ in rejected_files]
    assert_same_rows(warehouse.read(REJECTED_TABLE).drop("line_text"), rejected_records)
