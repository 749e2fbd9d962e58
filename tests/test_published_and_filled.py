"""The named table, filled holes, unified names, and number text kept as landed."""

import uuid

from pyspark.sql import functions as F

from meteoflow import entrypoints as E
from meteoflow.operators.forecast import flatten_bodies
from meteoflow.operators.reports import rainfall_ranking
from meteoflow.plans import load
from meteoflow.sinks.catalog import data_dictionary, named_observations, publish_observations
from meteoflow.sources.tables import Warehouse, scan_observations
from tests.compare import diff, duck, normalized, spark_rows


def test_numbers_keep_their_text(spark):
    # A made-up body: odd number layouts, and digits inside strings with escapes.
    body = r'{"latitude": 1.50, "hourly": {"time": ["t, 1.10, \"2\" \\", "u"], "temperature_2m": [1.10, -1e1], "weathercode":[12345678901234567890.10,null], "precipitation": ["3,4", 0]}}'
    responses = spark.createDataFrame([(1, 1, 0, body)], "response_id long, run_id long, position int, body string")
    places = spark.createDataFrame([(1, 0, "A", "B", 1.0, 2.0)], "run_id long, position int, city string, country string, latitude double, longitude double")
    first, second = flatten_bodies(responses, places).orderBy("hour_index").collect()
    assert (first.timestamp, first.temperature_2m, first.weathercode, first.precipitation) == ('t, 1.10, "2" \\', "1.10", "12345678901234567890.10", "3,4")
    assert (second.timestamp, second.temperature_2m, second.weathercode, second.precipitation) == ("u", "-1e1", None, "0")


def test_long_bodies_are_parsed(spark):
    times = ",".join(f'"{k}"' for k in range(50_000))
    body = f'{{"hourly": {{"time": [{times}], "temperature_2m": [{",".join(["1.0"] * 50_000)}]}}}}'
    responses = spark.createDataFrame([(1, 1, 0, body)], "response_id long, run_id long, position int, body string")
    places = spark.createDataFrame([(1, 0, "A", "B", 1.0, 2.0)], "run_id long, position int, city string, country string, latitude double, longitude double")
    assert flatten_bodies(responses, places).where("temperature_2m = '1.0'").count() == 50_000


def test_published_table_is_described_and_feeds_reports(spark, data_dir, scratch):
    stored = Warehouse(spark, f"{data_dir}/odd").observations()
    table = f"observations_{uuid.uuid4().hex}"
    name = publish_observations(stored, "weather_tests", table, f"{scratch}/published")
    published = named_observations(spark, name)
    assert normalized(spark_rows(published)) == normalized(spark_rows(stored))
    assert diff(rainfall_ranking(published), duck(f"{data_dir}/odd"), open(E.__file__.replace("entrypoints.py", "operators/rainfall_ranking.sql")).read()) is None
    rows = data_dictionary(published).orderBy("position").collect()
    assert [r.column_name for r in rows] == stored.columns and [r.data_type for r in rows] == [t for _, t in stored.dtypes]
    assert all(r.description for r in rows) and {r.row_count for r in rows} == {stored.count()}
    assert [r.null_count for r in rows] == [stored.where(F.col(c).isNull()).count() for c in stored.columns]
    publish_observations(stored, "weather_tests", table)
    assert spark.table(name).count() == 2 * stored.count()
