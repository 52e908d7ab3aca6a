import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from spcflow import schemas
from spcflow.operators.asof import asof_latest
from spcflow.operators.keys import key_conflicts, normalized, resolve_keys
from spcflow.operators.rolling import rolling_moments
from pyspark.sql import functions as F

BASE = dt.datetime(2024, 1, 1)


def _series(seed):
    rng = random.Random(seed)
    rows, sid = [], 0
    for m in range(3):
        for i in range(rng.choice([5, 40, 150])):
            sid += 1
            ts = BASE + dt.timedelta(minutes=rng.choice([0, 7, 30, 61, 200]) * i // 3)
            v = Decimal("5.00") if rng.random() < 0.1 else Decimal(str(round(rng.gauss(10, 2), 2)))
            rows.append((sid, m, ts, "t", v, "C"))
    return rows


def _brute(rows, w, inc):
    out = {}
    for m in {r[1] for r in rows}:
        s = sorted((r for r in rows if r[1] == m), key=lambda r: (r[2], r[0]))
        vals = [float(r[4]) for r in s]
        for i, r in enumerate(s):
            if (inc and i >= w - 1) or (not inc and i >= w):
                win = vals[i - w + 1:i + 1] if inc else vals[i - w:i]
                out[r[0]] = (np.mean(win), np.var(win, ddof=1))
    return out


@pytest.mark.parametrize("w,inc,target", [(4, False, 1_000_000), (4, True, 3), (20, False, 3), (6, True, 1_000_000)])
def test_rolling_matches_brute_force(spark, w, inc, target):
    rows = _series(w + target % 7)
    df = spark.createDataFrame(rows, schemas.MACHINE_SIGNAL)
    got = {r.signal_id: (r.window_mean, r.window_var) for r in
           rolling_moments(df, ["machine_id", "name"], ["ts", "signal_id"], "value_num", w, inc,
                           target_rows=target).collect()}
    want = _brute(rows, w, inc)
    assert got.keys() == want.keys()
    for k in want:
        assert np.allclose(got[k], want[k]), (k, got[k], want[k])


def test_rolling_constant_window_has_zero_variance(spark):
    rows = [(i, 1, BASE + dt.timedelta(minutes=i), "t", Decimal("3.30"), None) for i in range(1, 30)]
    got = rolling_moments(spark.createDataFrame(rows, schemas.MACHINE_SIGNAL), ["machine_id", "name"],
                          ["ts", "signal_id"], "value_num", 5, False).collect()
    assert got and all(r.window_var == 0.0 for r in got)


@pytest.mark.parametrize("target", [1_000_000, 2])
def test_asof_matches_brute_force(spark, target):
    rng = random.Random(3)
    left = [(i, rng.randint(1, 3), BASE + dt.timedelta(minutes=rng.randint(0, 3000))) for i in range(300)]
    right = [(100 + i, rng.randint(1, 3), BASE + dt.timedelta(minutes=rng.randint(0, 25) * 120), f"T{i % 3}")
             for i in range(30)]
    # two events exactly at a reading's time: the greater id wins
    right += [(999, left[0][1], left[0][2], "EQ"), (5, left[0][1], left[0][2], "EQ-low")]
    ldf = spark.createDataFrame(left, "signal_id long, machine_id long, ts timestamp")
    rdf = spark.createDataFrame(right, "pm_id long, machine_id long, started_at timestamp, event_type string")
    j = asof_latest(ldf, rdf, "machine_id", "ts", "started_at", "pm_id", ["event_type"], target_rows=target)
    got = {r.signal_id: (r.asof.pm_id if r.asof else None) for r in j.collect()}
    for sid, m, ts in left:
        cands = [(st, p) for p, mm, st, _ in right if mm == m and st <= ts]
        assert got[sid] == (max(cands)[1] if cands else None)
    assert got[left[0][0]] == 999


def test_resolve_keys(spark):
    m = spark.createDataFrame([(5, 1, "Coater-01", None), (2, 2, "Coater-01", None), (7, 1, "Etch", None)],
                              schemas.MACHINE)
    refs = spark.createDataFrame([(1, "7"), (2, "Coater-01"), (3, "coater-01"), (4, ""), (5, None), (6, "8")],
                                 "seq long, ref string")
    got = {r.seq: (r.machine_id, r.resolved) for r in resolve_keys(refs, m, "ref", "machine_id", "name").collect()}
    assert got == {1: (7, True), 2: (2, True), 3: (None, False), 4: (None, False), 5: (None, False),
                   6: (None, False)}


def test_key_conflicts(spark):
    m = spark.createDataFrame([(1, 1, "Coater-01", None), (2, 1, " coater-01\t", None), (3, 2, "Coater-01", None),
                               (4, 1, "Coater 01", None), (5, 1, "COATER-01", None)], schemas.MACHINE)
    got = {r.machine_id: r.other_ids for r in
           key_conflicts(m, [F.col("site_id"), normalized("name")], "machine_id").collect()}
    assert got == {1: [2, 5], 2: [1, 5], 5: [1, 2]}


@pytest.mark.parametrize("w,inc", [(4, False), (5, True)])
def test_rolling_hot_and_cold_series_split(spark, w, inc):
    # target 50: the 150-row series is hot (chunked path), the others are cold
    rows = _series(11)
    df = spark.createDataFrame(rows, schemas.MACHINE_SIGNAL)
    got = {r.signal_id: (r.window_mean, r.window_var) for r in
           rolling_moments(df, ["machine_id", "name"], ["ts", "signal_id"], "value_num", w, inc,
                           target_rows=50).collect()}
    want = _brute(rows, w, inc)
    assert got.keys() == want.keys()
    for k in want:
        assert np.allclose(got[k], want[k]), (k, got[k], want[k])


@pytest.mark.parametrize("target", [1_000_000, 20])
def test_previous_value_matches_lag(spark, target):
    from spcflow.operators.rolling import with_previous_value

    rows = _series(5)
    df = spark.createDataFrame(rows, schemas.MACHINE_SIGNAL)
    got = {r.signal_id: r.prev_value for r in
           with_previous_value(df, ["machine_id", "name"], ["ts", "signal_id"], "value_num",
                               target_rows=target).collect()}
    want = {}
    for m in {r[1] for r in rows}:
        s = sorted((r for r in rows if r[1] == m), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(s):
            want[r[0]] = s[i - 1][4] if i else None
    assert got == want


def test_patch_rows_nested_fields(spark):
    from spcflow.operators.patching import patch_rows

    target = spark.createDataFrame(
        [(1, "a", ("dark", "en")), (2, "b", ("light", "de"))],
        "id long, name string, settings struct<theme:string,language:string>")
    patches = spark.createDataFrame(
        [(1, 1, None, (None, "fr")), (2, 1, "a2", ("light", None)), (3, 9, "zz", ("x", "y"))],
        "seq long, id long, name string, settings struct<theme:string,language:string>")
    got = {r.id: (r.name, r.settings.theme, r.settings.language) for r in
           patch_rows(target, patches, "id", "seq", ["name", "settings.theme", "settings.language"]).collect()}
    assert got == {1: ("a2", "light", "fr"), 2: ("b", "light", "de")}
