import math

import pytest

from spcflow.plans import signals as sg
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows

CASES = [
    (sg.recent_signals_job, sg.RECENT_SIGNALS_SQL),
    (sg.signal_limit_breaches_daily_job, sg.SIGNAL_LIMIT_BREACHES_DAILY_SQL),
    (sg.signal_unit_map_job, sg.SIGNAL_UNIT_MAP_SQL),
    (sg.signal_reimport_dedup_job, sg.SIGNAL_REIMPORT_DEDUP_SQL),
    (sg.control_limits_job, sg.CONTROL_LIMITS_SQL),
    (sg.sigma_excursions_job, sg.SIGMA_EXCURSIONS_SQL),
    (sg.rolling_variance_alarms_job, sg.ROLLING_VARIANCE_ALARMS_SQL),
    (sg.humidity_band_violations_job, sg.HUMIDITY_BAND_VIOLATIONS_SQL),
    (sg.signal_maintenance_asof_job, sg.SIGNAL_MAINTENANCE_ASOF_SQL),
    (sg.facet_values_job, sg.FACET_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_signal_reports_match_sql(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck_connection(sf001), sql)
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_active_series_within_error(spark, sf001):
    got = {(r.site_id, r.day): (r.readings, r.series) for r in sg.active_series_approx_job(spark, sf001).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck_connection(sf001).execute(sg.ACTIVE_SERIES_APPROX_SQL).fetchall()}
    assert got.keys() == want.keys()
    ok = sum(1 for k in want if got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) <= 0.05 * want[k][1])
    assert ok >= 0.95 * len(want)


def test_quantiles_within_rank_error(spark, sf001):
    got = sg.signal_quantiles_approx_job(spark, sf001).collect()
    con = duck_connection(sf001)
    vals = con.execute("""
        SELECT m.machine_type, s.name, list(s.value_num::DOUBLE ORDER BY s.value_num)
        FROM machine_signal s JOIN (SELECT machine_id, any_value(machine_type) machine_type FROM machine GROUP BY 1) m
        USING (machine_id) WHERE s.value_num IS NOT NULL GROUP BY 1, 2""").fetchall()
    groups = {(t, n): v for t, n, v in vals}
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.machine_type, r.name)]
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            # 1-based ranks held by the reported value (repeated values span a range)
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            exact = math.ceil(q * n)
            assert hi >= lo, (r, q)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n, (r, q, lo, hi, exact)


def test_recent_signals_skips_unknown_machines_exactly(spark):
    import datetime as dt
    from decimal import Decimal

    from spcflow import schemas

    base = dt.datetime(2024, 1, 1)
    # the newest 40 readings belong to an unknown machine; 30 older ones to known machines
    rows = [(i, 9, base + dt.timedelta(minutes=100 + i), "t", Decimal(1), None) for i in range(40)]
    rows += [(100 + i, 1 + i % 2, base + dt.timedelta(minutes=i), "t", Decimal(2), "C") for i in range(30)]
    sig = spark.createDataFrame(rows, schemas.MACHINE_SIGNAL)
    m = spark.createDataFrame([(1, 1, "A", None), (2, 1, "B", None)], schemas.MACHINE)
    got = [r.signal_id for r in sg.recent_signals(sig, m, k=10).collect()]
    assert got == list(range(129, 119, -1))
    assert len(sg.recent_signals(sig, m, k=100).collect()) == 30
