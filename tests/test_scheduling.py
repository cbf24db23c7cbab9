"""Test the monthly scoring schedule and the comparison of less frequent refresh schedules."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from cashtide.jobs.scheduling import ScoringSchedule
from cashtide.operators.refresh import compare_refresh_schedules
from cashtide.operators.small_tables import create_local_relation
from cashtide.plans import scoring_sql
from cashtide.schema import PAST_PREDICTIONS_SCHEMA
from tests.support import assert_matches_sql, assert_same_rows, day, to_money


def test_scheduled_runs_execute_once_when_due_and_commit_atomically(
    small, tmp_path, stop_before_commit
):
    def open_schedule() -> ScoringSchedule:
        return ScoringSchedule(small.spark, str(tmp_path))

    def run_on(run_date: str) -> int:
        loaded_df = small.transactions.filter(f"loaded_on <= '{run_date}'")
        return open_schedule().run_due(
            loaded_df, small.dictionaries, small.models, day(run_date)
        )

    assert [
        run_on(run_date) for run_date in ("2015-09-04", "2015-10-05", "2015-11-04")
    ] == [0, 2, 0]
    committed_rows = open_schedule().predictions().collect()
    stop_before_commit()
    with pytest.raises(InterruptedError):
        run_on("2016-08-05")
    assert_same_rows(open_schedule().predictions(), committed_rows)
    assert run_on("2016-08-05") == 10
    assert_matches_sql(
        open_schedule().predictions(), small.folder, scoring_sql.SCHEDULED_PREDICTIONS
    )
    on_time_df = small.transactions.filter(
        "loaded_on <= last_day(transaction_date) + 5"
    )
    assert open_schedule().output("extracts").count() == on_time_df.count()
    assert (
        open_schedule().output("metrics").select("run_month").distinct().count() == 12
    )


def test_refresh_schedule_metrics_match_expected_values(spark):
    def make_prediction(
        user_id: int, month: int, pred: float, total: int, hour: int = 0
    ) -> tuple:
        estimates = (pred, pred - 1, pred + 1)
        scored_at = datetime(2015, month + 1, 2, hour, tzinfo=UTC)
        return (
            user_id,
            day(f"2015-0{month}"),
            scored_at,
            False,
            *estimates,
            *estimates,
            *[to_money(total)] * 2,
        )

    rows = [
        make_prediction(1, 1, 99.0, 0),
        *[make_prediction(1, 1, 10.0, 0, hour=1)] * 2,
        make_prediction(1, 2, 20.0, 11),
    ]
    rows += [make_prediction(1, 4, 0.0, 17), make_prediction(2, 4, 0.0, 5)]
    result = compare_refresh_schedules(
        create_local_relation(spark, rows, PAST_PREDICTIONS_SCHEMA.toDDL()), [1, 2]
    )
    assert_same_rows(
        result.filter("flow = 'inflow'").drop("flow"),
        [(1, 3, 1, 1.5, 5**0.5, 2.0, 0.5), (2, 3, 1, 2.0, 5.0, 4.0, 0.5)],
    )
