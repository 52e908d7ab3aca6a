import datetime as dt
from decimal import Decimal

from spcflow import schemas
from spcflow.plans import machine_health as mh
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows


def test_machine_health_matches_sql(spark, sf001):
    got = spark_rows(mh.machine_health_job(spark, sf001))
    want = duck_rows(duck_connection(sf001), mh.MACHINE_HEALTH_SQL)
    assert got, "expected series in range"
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_fleet_status_matches_sql(spark, sf001):
    got = spark_rows(mh.fleet_status_by_site_job(spark, sf001))
    want = duck_rows(duck_connection(sf001), mh.FLEET_STATUS_BY_SITE_SQL)
    assert diff_rows(got, want) is None, diff_rows(got, want)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_machine_health_edge_cases(spark):
    D = Decimal
    sig = spark.createDataFrame(
        [
            # one reading only: no output
            (1, 1, _ts("2024-01-01 10:00:00"), "temp", D("1"), "C"),
            # tied timestamps: higher signal_id is the latest
            (2, 2, _ts("2024-01-01 10:00:00"), "temp", D("100"), None),
            (3, 2, _ts("2024-01-01 10:00:00"), "temp", D("95"), "C"),
            # previous NULL value keeps the series; change is 0
            (4, 3, _ts("2024-01-01 09:00:00"), "temp", None, "C"),
            (5, 3, _ts("2024-01-01 10:00:00"), "temp", D("50"), "C"),
            # previous just out of range: the series has one reading in range
            (6, 4, _ts("2024-01-01 05:59:59.999999"), "temp", D("10"), "C"),
            (7, 4, _ts("2024-01-01 11:00:00"), "temp", D("10"), "C"),
            # previous 0 gives change 0; negative previous uses |previous|
            (8, 5, _ts("2024-01-01 09:00:00"), "temp", D("0"), "C"),
            (9, 5, _ts("2024-01-01 10:00:00"), "temp", D("5"), "C"),
            (10, 6, _ts("2024-01-01 09:00:00"), "temp", D("-8"), "C"),
            (11, 6, _ts("2024-01-01 10:00:00"), "temp", D("-6"), "C"),
        ],
        schemas.MACHINE_SIGNAL,
    )
    spec = spark.createDataFrame(
        [("temp", None, D("0"), D("95"), None), ("temp", None, D("0"), D("90"), _ts("2023-01-01 00:00:00")),
         ("temp", 2, D("1"), D("99"), None), ("temp", 2, D("1"), D("99"), None)],
        schemas.SPEC_LIMIT,
    )
    base = spark.createDataFrame([("temp", None, D("10"), D("60"))], schemas.BASELINE)
    rows = mh.machine_health(sig, spec, base, "2024-01-01 12:00:00", 6).collect()
    by = {}
    for r in rows:
        by.setdefault(r.machine_id, []).append(r)
    assert set(by) == {2, 3, 5, 6}
    m2 = sorted(by[2], key=lambda r: r.usl)
    # global (0, 95) and machine (1, 99), each once
    assert [(r.lsl, r.usl) for r in m2] == [(D("0"), D("95")), (D("1"), D("99"))]
    assert all(r.current_value == D("95") and r.unit == "C" for r in m2)
    assert m2[0].status == "warning"  # 95 is on the spec limit, above ucl 60
    assert m2[0].percent_change == -5.0
    assert by[3][0].percent_change == 0.0 and by[3][0].previous_value is None
    assert by[5][0].percent_change == 0.0
    assert by[6][0].percent_change == 25.0
    assert [p.signal_id for p in by[5][0].trend] == [8, 9]


def test_latest_signal_change_matches_sql(spark, sf001):
    got = spark_rows(mh.latest_signal_change_job(spark, sf001).select(
        "machine_id", "name", "unit", "current_value", "previous_value", "percent_change"))
    want = duck_rows(duck_connection(sf001), mh.LATEST_SIGNAL_CHANGE_SQL)
    assert diff_rows(got, want) is None, diff_rows(got, want)
