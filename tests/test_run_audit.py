"""The run audit on a small load log made up here."""

from datetime import datetime, timedelta, timezone

from meteoflow.operators.runs import load_run_audit
from meteoflow.schemas import LOAD_LOG

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_attempts_outcomes_and_phase_times(spark):
    told = {
        1: ["started", "fetched", "transformed", "loaded", "completed"],
        2: ["started", "fetched", "failed", "started", "fetched", "transformed", "completed"],
        3: ["started", "completed", "started", "fetched"],
        9: ["started"],
    }
    rows = [(100 * run + k, run, phase, T0 + timedelta(seconds=2 * k), None) for run, phases in told.items() for k, phase in enumerate(phases)]
    log = spark.createDataFrame([*rows, rows[0]], LOAD_LOG)
    summary = spark.createDataFrame([(run, 5, 4, 9) for run in (1, 2, 3, 4)], "run_id long, rows_fetched long, rows_transformed long, table_rows_after long")
    got = {r.run_id: (r.attempts, r.outcome, r.last_phase, r.fetch_s, r.transform_s, r.load_s) for r in load_run_audit(summary, log).collect()}
    assert got == {
        1: (1, "completed", "completed", 2.0, 2.0, 2.0),
        2: (2, "recovered", "completed", 2.0, 2.0, None),
        3: (2, "unfinished", "fetched", 2.0, None, None),
        4: (0, "unfinished", None, None, None, None),
    }
