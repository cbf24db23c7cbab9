"""Test that prediction files are read by column name. The malformed files are synthetic."""

from __future__ import annotations

import pytest

from cashtide.jobs.reporting import evaluate_deliveries
from cashtide.schema import SCORED_CUSTOMERS_SCHEMA
from cashtide.sources.prediction_files import read_prediction_files
from tests.support import assert_same_rows, read_csv_rows

ROWS = [
    (1, "False", 12, 9, 11, 1, "", 5, "10.00", "1.00"),
    (2, "False", 18, 25, 30, 3, 0, 5, "20.00", "3.00"),
]


def write(path, columns, rows=ROWS) -> None:
    records = [
        dict(zip(SCORED_CUSTOMERS_SCHEMA.names, row, strict=True)) for row in rows
    ]
    lines = [[record.get(column, '"x,y"') for column in columns] for record in records]
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(",".join(map(str, line)) + "\n" for line in [columns, *lines])
    )


def test_ignores_column_order_and_extra_columns(spark, tmp_path):
    write(tmp_path / "in" / "plain.csv", SCORED_CUSTOMERS_SCHEMA.names)
    write(
        tmp_path / "in" / "März 1.csv",
        ["", "memo", *sorted(SCORED_CUSTOMERS_SCHEMA.names[1:])],
    )
    metrics_df = evaluate_deliveries(spark, str(tmp_path / "in"), str(tmp_path))
    expected = [("inflow", "returning", 2, 2.0, 0.84, 2.0, 0.5)]
    expected += [("outflow", "returning", 2, 0.0, 1.0, 0.0, 0.5)]
    assert_same_rows(
        metrics_df,
        [(name, *row) for name in ("plain.csv", "März 1.csv") for row in expected],
    )
    for entry in read_csv_rows(tmp_path / "report" / "deliveries"):
        for table, count in {
            "eval_metrics": 2,
            "points": 4,
            "bound_size_boxplot": 2,
        }.items():
            partition_dir = (
                tmp_path / "report" / table / f"delivery={entry['delivery']}"
            )
            assert len(read_csv_rows(partition_dir)) == count


def test_missing_column_error_reports_file_and_column(spark, tmp_path):
    write(tmp_path / "whole.csv", SCORED_CUSTOMERS_SCHEMA.names)
    write(tmp_path / "short.csv", SCORED_CUSTOMERS_SCHEMA.names[:-1])
    with pytest.raises(ValueError, match="short.csv has no column out_flow_sum$"):
        read_prediction_files(spark, str(tmp_path))


def test_malformed_or_missing_value_raises(spark, tmp_path):
    write(
        tmp_path / "a.csv", SCORED_CUSTOMERS_SCHEMA.names, [(1, "maybe", *ROWS[0][2:])]
    )
    with pytest.raises(Exception, match="a.csv: cannot read is_new_customer"):
        read_prediction_files(spark, str(tmp_path / "a.csv")).collect()
    write(tmp_path / "b.csv", SCORED_CUSTOMERS_SCHEMA.names, [(*ROWS[0][:-1], "")])
    with pytest.raises(ValueError, match="lack out_flow_sum in 1 rows"):
        evaluate_deliveries(spark, str(tmp_path / "b.csv"), str(tmp_path / "out"))
