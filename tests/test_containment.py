import datetime as dt
from decimal import Decimal

import pytest

from spcflow import schemas
from spcflow.plans import containment as ct
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows

CASES = [
    (ct.lot_exposure_job, ct.LOT_EXPOSURE_SQL),
    (ct.maintenance_effect_job, ct.MAINTENANCE_EFFECT_SQL),
    (ct.process_capability_job, ct.PROCESS_CAPABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf0001, job, sql):
    got = spark_rows(job(spark, sf0001))
    want = duck_rows(duck_connection(sf0001), sql)
    assert got
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_lot_bounds(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    lots = spark.createDataFrame(
        [(1, 7, 1, "a", t[1], t[3], None), (2, 7, 1, "b", t[2], None, None), (3, 7, 1, "c", t[3], t[3], None),
         (4, None, 1, "d", t[0], None, None), (5, 7, 1, "e", None, t[5], None)], schemas.PRODUCTION_LOT)
    machines = spark.createDataFrame([(1, 7, "m", "x")], schemas.MACHINE)
    readings = spark.createDataFrame(
        [(i, 1, t[i], "temp", Decimal(v) if v else None, "C") for i, v in enumerate([99, 1, None, 99, 99])]
        + [(9, 2, t[1], "temp", Decimal(99), "C")], schemas.MACHINE_SIGNAL)
    specs = spark.createDataFrame([("temp", None, None, Decimal(50), None)], schemas.SPEC_LIMIT)
    base = spark.createDataFrame([("temp", 1, Decimal(5), None)], schemas.BASELINE)
    got = {r.lot_id: tuple(r)[1:] for r in ct.lot_exposure(lots, machines, readings, specs, base).collect()}
    assert got == {1: (2, 0, 1, None), 2: (3, 2, 0, t[3]), 3: (0, 0, 0, None), 4: (0, 0, 0, None),
                   5: (0, 0, 0, None)}


def test_capability_without_spread_or_with_one_limit(spark):
    at = dt.datetime(2024, 1, 1)
    readings = spark.createDataFrame(
        [(1, 1, at, "flat", Decimal("0.1"), ""), (2, 1, at, "flat", Decimal("0.1"), ""), (3, 1, at, "one", Decimal(1), ""),
         (4, 1, at, "one", Decimal(3), ""), (5, 1, at, "single", Decimal(3), "")], schemas.MACHINE_SIGNAL)
    specs = spark.createDataFrame(
        [("flat", None, Decimal(0), Decimal(1), None), ("one", 1, None, Decimal(8), None),
         ("one", None, None, None, None), ("single", 1, Decimal(0), None, None)], schemas.SPEC_LIMIT)
    rows = ct.process_capability(readings, spark.createDataFrame([], schemas.QC_TEST_RESULT),
                                 spark.createDataFrame([], schemas.QC_INSPECTION), specs).collect()
    got = {r.parameter: (r.sd, r.cp, r.cpk) for r in rows}
    assert got["flat"] == (0.0, None, None)
    assert got["one"][1] is None and got["one"][2] == pytest.approx(6 / (3 * 2 ** 0.5))
    assert set(got) == {"flat", "one"}


def test_overlapping_maintenance_does_not_multiply_readings(spark):
    t = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(80)]
    readings = spark.createDataFrame(
        [(i, 1, at, "temp", Decimal(i), "C") for i, at in enumerate(t)] + [(99, 1, None, "temp", Decimal(1), "C")],
        schemas.MACHINE_SIGNAL)
    events = spark.createDataFrame([(i, 1, t[start], t[end] if end else None) for i, (start, end) in enumerate(
        [(24, 48), (24, 48), (30, None), (40, 50), (0, 10)])],
        "pm_id long, machine_id long, started_at timestamp, ended_at timestamp")
    specs = spark.createDataFrame([("temp", None, None, Decimal(50), None)], schemas.SPEC_LIMIT)
    effect = ct.maintenance_effect(events, readings, specs, spark.createDataFrame([], schemas.BASELINE))
    got = {r.pm_id: (r.n_before, r.mean_before, r.out_before, r.n_after, r.mean_after, r.out_after) for r in effect.collect()}
    whole = (24, 11.5, 0, 24, 59.5, 21)
    assert got == {0: whole, 1: whole, 2: (24, 17.5, 0, 24, 41.5, 3), 3: (24, 27.5, 0, 24, 61.5, 23)}
    # A join on ranges would pair every reading with every event around it.
    plan = effect._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and (">=" in line or "<" in line)]


def test_lot_edges_take_running_sums_only(spark):
    t = [dt.datetime(2024, 1, 1, h, m) for h in range(3) for m in (0, 30)]
    readings = spark.createDataFrame([(7, at, i == 3, i == 4) for i, at in enumerate(t)] + [(7, t[3], False, True)],
                                     "site_id long, ts timestamp, critical boolean, warning boolean")
    marks = spark.createDataFrame([(7, t[0]), (7, t[3]), (7, t[4]), (7, dt.datetime(2024, 1, 2)), (8, t[0])],
                                  "site_id long, ts timestamp")
    edges = ct._breaches_from(readings, marks)
    got = {(r.site_id, r.ts): (r.readings, r.critical, r.warning, r.next_critical_at) for r in edges.collect()}
    assert got == {(7, t[0]): (7, 1, 2, t[3]), (7, t[3]): (4, 1, 2, t[3]), (7, t[4]): (2, 0, 1, None),
                   (7, dt.datetime(2024, 1, 2)): (0, 0, 0, None), (8, t[0]): (0, 0, 0, None)}
    # A frame that reaches from each row to the end is summed anew for every row.
    assert "currentrow$(), unboundedfollowing$()" not in edges._jdf.queryExecution().optimizedPlan().toString()
