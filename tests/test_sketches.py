"""Approximate reports checked against exact brute-force results."""

from collections import defaultdict
from meteoflow.operators.reports import temperature_percentiles
from meteoflow.sources.tables import Warehouse


def test_percentiles_within_rank_tolerance(spark, data_dir):
    obs = Warehouse(spark, f"{data_dir}/odd").observations()
    values = defaultdict(list)
    for r in obs.select("city", "hour_of_day", "temperature_c").collect():
        if r.temperature_c is not None:
            values[(r.city, r.hour_of_day)].append(r.temperature_c)
    for r in temperature_percentiles(obs).collect():
        vs = sorted(values.get((r.city, r.hour_of_day), []))
        n = len(vs)
        if n == 0:
            assert r.p50_temp_c is None and r.p90_temp_c is None
            continue
        for got, q in ((r.p50_temp_c, 0.5), (r.p90_temp_c, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
