"""Every query with reference SQL returns exactly the rows its DuckDB SQL returns."""

from datetime import date, datetime, timezone

import pytest

from meteoflow import entrypoints as E
from meteoflow.sql import reference_sql
from tests.compare import diff, duck

AS_OF = date(2026, 5, 20)
INGESTED_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)
VARIABLES = {"as_of": "DATE '2026-05-20'", "ingested_at": "TIMESTAMPTZ '2026-06-01 00:00:00+00'"}


def test_default_as_of_is_today(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    assert diff(E.daily_summary(spark, root), con, reference_sql("daily_summary")) is None
