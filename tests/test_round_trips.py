"""Values that once got lost on the way: text in previews, partitioned streams, very large readings."""

from datetime import date, datetime, timezone

from meteoflow.operators.reports import hourly_profile
from meteoflow.schemas import OBSERVATIONS


def row(city="a", temperature=20.0):
    hour = datetime(2026, 3, 1, 5)
    return (city, "X", 1.0, 2.0, hour, date(2026, 3, 1), 5, temperature, 20.0, 0.0, 50.0, 0.0, 5.0, 0,
            "clear sky", "comfortable", "light breeze", False, datetime(2026, 3, 2, tzinfo=timezone.utc))


def test_a_huge_reading_is_left_out_of_means(spark):
    df = spark.createDataFrame([row(), row(temperature=1e30)], OBSERVATIONS)
    assert [r.avg_temp_c for r in hourly_profile(df).collect()] == [20.0]
