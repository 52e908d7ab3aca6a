"""Values that must be exact: elapsed time, thresholds, formats and text as exported."""

import datetime as dt
import os

from spcflow import schemas
from spcflow.functions import duration_minutes, hours_between, total_hours
from spcflow.operators.keys import resolve_keys
from spcflow.operators.validation import is_json_object
from spcflow.plans.rules import rule_checks
from spcflow.plans.signals import target_deviation
from spcflow.sources import read_table
from spcflow.sources.delimited import scan_delimited
from spcflow.streaming.alerts import recommendation_messages

T0 = dt.datetime(2024, 3, 1)


def _events(spark, *seconds):
    return spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=s)) for s in seconds], "a timestamp, b timestamp")


def test_hours_are_rounded_once_after_summing(spark):
    assert _events(spark, 7, 7, 4).agg(total_hours("a", "b")).first()[0] == 0.01
    assert _events(spark, -18).agg(total_hours("a", "b")).first()[0] == -0.01


def test_minutes_round_half_away_from_zero(spark):
    rows = _events(spark, 29.99999, 30, 89.99999, -30).select(duration_minutes("a", "b")).collect()
    assert [r[0] for r in rows] == [0, 1, 1, -1]


def test_hours_as_a_fraction(spark):
    assert _events(spark, 1).select(hours_between("a", "b")).first()[0] == 1 / 3600


def test_text_after_an_object_and_line_ends_in_codes_are_rejected(spark):
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} x',), ("[1]",), ("{",), (None,), ("{}",)], "j string")
    assert [r[0] for r in rows.select(is_json_object("j")).collect()] == [True, False, False, False, False, True]
    code = dict(rule_checks())["code_format"]
    rows = spark.createDataFrame([("ABC_1",), ("ABC\n",)], "code string")
    assert [r[0] for r in rows.select(code).collect()] == [True, False]


def test_digits_with_a_line_end_are_a_name(spark):
    refs = spark.createDataFrame([("13",), ("13\n",)], "ref string")
    machines = spark.createDataFrame([(13, "Coater-01")], "machine_id long, name string")
    got = {r.ref: r.resolved for r in resolve_keys(refs, machines, "ref", "machine_id", "name").collect()}
    assert got == {"13": True, "13\n": False}


def test_deviation_is_judged_before_it_is_rounded(spark):
    limits = spark.createDataFrame([("temperature", None, 90, 110, None)],
                                   "parameter_name string, machine_id long, lsl int, usl int, effective_to timestamp") \
        .selectExpr("parameter_name", "machine_id", "cast(lsl as decimal(18,6)) lsl", "cast(usl as decimal(18,6)) usl",
                    "effective_to")
    signals = spark.createDataFrame([(1, 1, "temperature", T0, "105.00004"), (2, 1, "temperature", T0, "105")],
                                    "signal_id long, machine_id long, name string, ts timestamp, v string") \
        .selectExpr("signal_id", "machine_id", "name", "ts", "cast(v as decimal(18,6)) value_num")
    assert [r.signal_id for r in target_deviation(signals, limits).collect()] == [1]


def test_recommendation_messages_carry_nothing_but_type_and_time(spark):
    events = spark.createDataFrame([(1, T0, "recommendation"), (2, T0, "recommendation"), (3, T0, "message")],
                                   "event_id long, created_at timestamp, kind string")
    messages = recommendation_messages(events)
    assert messages.columns == ["type", "timestamp"] and messages.count() == 2


def test_exported_text_keeps_its_outer_spaces(spark, sf0001, scratch_dir):
    signals = read_table(spark, sf0001, "machine_signal")
    path = os.path.join(scratch_dir, "signals")
    signals.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    rows, _ = scan_delimited(spark, path, schemas.MACHINE_SIGNAL, ["signal_id", "machine_id", "ts", "name"])
    columns = ["signal_id", "machine_id", "ts", "name", "value_num", "unit"]
    assert rows.select(columns).exceptAll(signals.select(columns)).isEmpty()
    assert rows.count() == signals.count()
