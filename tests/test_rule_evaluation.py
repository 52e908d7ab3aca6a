import datetime as dt
import os
from decimal import Decimal

import pytest

from spcflow import schemas
from spcflow.plans import evaluation as ev
from spcflow.session import checkpoint_root, materialize
from spcflow.sources import read_table

CODES = ["SIGMA_EXCURSION", "FEED_VARIANCE", "RUN_OF_SEVEN", "TREND_SIX", "INSPECTOR_BIAS", "HUMIDITY_BAND", "OTHER"]


@pytest.fixture()
def definitions(spark):
    return spark.createDataFrame([(i, code, "name", None) for i, code in enumerate(CODES, 1)], schemas.RULE_DEFINITION)


def test_every_enabled_rule_is_evaluated_or_rejected(spark, sf0001):
    instances, definitions = read_table(spark, sf0001, "rule_instance"), read_table(spark, sf0001, "rule_definition")
    rejected = {r.rule_instance_id for r in ev.rejected_rules(instances, definitions).collect()}
    rules = ev.enabled_rules(instances, definitions)
    taken = {r.rule_instance_id for r in rules.where("size(reasons) = 0").collect()}
    assert not rejected & taken
    assert rejected | taken == {r.rule_instance_id for r in instances.where("is_enabled").collect()}


def test_rejects_tell_why(spark, definitions):
    rules = spark.createDataFrame(
        [(1, 5, "SIGNAL", "temp", True, 3, "{}"), (2, 7, "QC", "temp", True, 3, "{}"), (3, 1, "QC", "temp", True, 9, "{}"),
         (4, 1, "QC", "temp", True, 3, "{}"), (5, 7, "QC", "temp", False, 3, "{}")], schemas.RULE_INSTANCE)
    got = {r.rule_instance_id: r.reasons for r in ev.rejected_rules(rules, definitions).collect()}
    assert got == {1: ["no evaluation for code and scope"], 2: ["no evaluation for code and scope"], 3: ["severity"]}


def test_long_series_give_the_same_detections(spark, definitions):
    start = dt.datetime(2024, 1, 1)
    # Machine 1 reports often, machine 2 seldom; a jump, a ramp and noise that repeats.
    values = [(i * 7919) % 13 for i in range(120)] + [90] + list(range(10)) + [3] * 9
    readings = spark.createDataFrame(
        [(m * 1000 + i, m, start + dt.timedelta(hours=i), "temp", Decimal(v), "C")
         for m, count in ((1, 140), (2, 30)) for i, v in enumerate(values[:count])], schemas.MACHINE_SIGNAL)
    instances = spark.createDataFrame(
        [(1, 1, "SIGNAL", "temp", True, 3, '{"window": 5, "sigma_threshold": 1.5}'),
         (2, 1, "SIGNAL", "temp", True, 2, '{"window": 30, "sigma_threshold": 2}'),
         (3, 2, "SIGNAL", "temp", True, 2, '{"window": 6}'), (4, 3, "SIGNAL", "temp", True, 2, None),
         (5, 4, "SIGNAL", "temp", True, 2, None), (6, 1, "SIGNAL", "temp", True, 1, '{"window": 5}')],
        schemas.RULE_INSTANCE)
    rules = materialize(ev.enabled_rules(instances, definitions).drop("reasons"), "rules")
    series = ev.all_readings(readings, spark.createDataFrame([], schemas.QC_INSPECTION),
                             spark.createDataFrame([], schemas.QC_TEST_RESULT))

    def found(target_rows):
        rows = ev.window_detections(series, rules, target_rows).collect()
        return sorted((r.rule_instance_id, r.machine_id, r.subject, round(r.score, 9)) for r in rows)

    plain = found(1_000_000)
    assert {r[0] for r in plain} == {1, 2, 3, 4, 5, 6}
    assert found(50) == plain


def test_long_series_do_not_read_all_readings_again(spark, definitions):
    start, seen = dt.datetime(2024, 1, 1), spark.sparkContext.accumulator(0)

    def reading(i):
        seen.add(1)
        return i, 1 if i < 90 else 2, start + dt.timedelta(hours=i), "temp", Decimal(i * 7919 % 13), "C"

    readings = spark.createDataFrame(spark.sparkContext.parallelize(range(100), 2).map(reading), schemas.MACHINE_SIGNAL)
    instances = spark.createDataFrame([(i, i, "SIGNAL", "temp", True, 3, None) for i in (1, 2, 3, 4)], schemas.RULE_INSTANCE)
    rules = materialize(ev.enabled_rules(instances, definitions).drop("reasons"), "rules")
    series = ev.all_readings(readings, spark.createDataFrame([], schemas.QC_INSPECTION),
                             spark.createDataFrame([], schemas.QC_TEST_RESULT))
    assert ev.window_detections(series, rules, 50).count() > 0
    # To find the long series, to store them, and for the others.
    assert seen.value <= 3 * 100


def test_long_series_are_stored_once_whatever_the_rules(spark, definitions):
    start, folder = dt.datetime(2024, 1, 1), checkpoint_root(spark).removeprefix("file:")
    readings = spark.createDataFrame([(i, 1, start + dt.timedelta(hours=i), "temp", Decimal(i * 7919 % 13), "C")
                                      for i in range(100)], schemas.MACHINE_SIGNAL)
    instances = spark.createDataFrame([(i, i, "SIGNAL", "temp", True, 3, None) for i in (1, 2, 3, 4)], schemas.RULE_INSTANCE)
    rules = materialize(ev.enabled_rules(instances, definitions).drop("reasons"), "rules")
    series = ev.all_readings(readings, spark.createDataFrame([], schemas.QC_INSPECTION),
                             spark.createDataFrame([], schemas.QC_TEST_RESULT))
    before = set(os.listdir(folder))
    assert ev.window_detections(series, rules, 50).count() > 0
    assert sorted(f.rsplit("-", 1)[0] for f in set(os.listdir(folder)) - before) == ["hot-series", "long-series"]


def test_inspection_results_follow_rules_of_their_scope(spark, definitions):
    at = dt.datetime(2024, 1, 1)
    inspections = spark.createDataFrame([(1, 1, 1, 4, at, "x", None)], schemas.QC_INSPECTION)
    results = spark.createDataFrame([(8, 1, 1, "humidity", Decimal(80), "%", None)], schemas.QC_TEST_RESULT)
    readings = spark.createDataFrame([(8, 4, at, "humidity", Decimal(10), "%")], schemas.MACHINE_SIGNAL)
    instances = spark.createDataFrame([(1, 6, "QC", "humidity", True, 3, None)], schemas.RULE_INSTANCE)
    rules = ev.enabled_rules(instances, definitions).drop("reasons")
    rows = ev.band_detections(ev.all_readings(readings, inspections, results), rules,
                              spark.createDataFrame([], schemas.SPEC_LIMIT)).collect()
    assert [(r.subject, r.machine_id, r.score) for r in rows] == [("qc_test:8", 4, 1.0)]


def test_alert_ids_tell_detections_apart(spark):
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(1, "A", "p", 1, "11", at, 1.0, 1.0, 3), (11, "A", "p", 1, "1", at, 1.0, 1.0, 3)], ev.DETECTION_SCHEMA)
    assert len({r.alert_id for r in ev.open_alerts(rows).collect()}) == 2


def test_overview_takes_the_newest_alert_without_sorting_all(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Rules 2 and 11 raise alerts at the same time: ids in text order decide, so rule 2 does.
    rows = [(11, "A", "p", 1, "9", late, 1.0, 1.0, 1), (2, "A", "p", 1, "1", late, 1.0, 1.0, 3),
            (3, "A", "p", 1, "5", early, 1.0, 1.0, 1), (3, "A", "q", 1, "5", early, 1.0, 1.0, 2)]
    stored = str(tmp_path / "detections")
    spark.createDataFrame(rows, ev.DETECTION_SCHEMA).write.parquet(stored)
    overview = ev.relational_alert_overview_job(spark, "", detections_path=stored)
    assert {r.tier: [m.name for m in r.members] for r in overview.collect()} == {"critical": ["p"], "warning": ["q"]}
    plan = overview._jdf.queryExecution().sparkPlan().toString().splitlines()
    below = [line for line in plan if "Sort" in line or "WindowGroupLimit" in line or "partial_max(" in line]
    assert "partial_max(" in below[-1]
