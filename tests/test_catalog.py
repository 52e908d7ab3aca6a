"""Catalog tables: quality parameters by source, imported rules, search modes, JSON numbers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from spcflow import schemas
from spcflow.functions import measure_number
from spcflow.plans import catalog, notifications, snapshots
from spcflow.sources import read_table
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows


def parameter(id, source, name, active=True, target=None):
    return (id, source, name, "Process", None, None, None, None, None, target, "Warning", None, active)


def test_parameters_come_from_the_first_source_that_has_any(spark):
    rows = [parameter("1", "relational", "humidity", target=D("45")), parameter("2", "relational", "pressure", False),
            parameter("a", "document", "humidity", target=D("50")), parameter("b", "document", "flow", None)]
    table = spark.createDataFrame(rows, schemas.QUALITY_PARAMETER)
    got = [(r.id, r.target, r.unit, r.status) for r in catalog.quality_parameters(table).collect()]
    assert got == [("1", D("45"), "", "Warning")]
    # No active parameter in the first source: all of the second.
    assert {r.id for r in catalog.quality_parameters(table.where("id <> '1'")).collect()} == {"a", "b"}
    assert catalog.quality_parameters(table.where("false")).count() == 0


def test_parameter_listing_equals_reference_sql(spark, sf0001):
    got = spark_rows(catalog.quality_parameter_listing_job(spark, sf0001))
    assert got and diff_rows(got, duck_rows(duck_connection(sf0001), catalog.QUALITY_PARAMETER_LISTING_SQL)) is None


def test_imported_rules_refer_to_stored_definitions(spark, scratch_dir, sf0001):
    definitions, instances = (read_table(spark, sf0001, t) for t in ("rule_definition", "rule_instance"))
    code = definitions.first().code
    batch = spark.createDataFrame(
        [(1, None, code, "Known", None, "QC", "a", None, 2, None), (2, None, "NEW_B", "New B", None, "QC", "b", None, 1, None),
         (3, None, "NEW_A", "New A", "text", "QC", "c", False, 3, "{}"), (4, None, None, None, None, "QC", "d", None, 1, None)],
        "seq long, rule_def_id long, code string, name string, description string, scope string, parameter_name string, "
        "is_enabled boolean, severity int, config_json string")
    stored = snapshots.import_rules_to(definitions, instances, batch, f"{scratch_dir}/rules")
    codes = spark.read.parquet(f"{scratch_dir}/rules/rule_definition")
    got = stored.join(codes, "rule_def_id").where("parameter_name in ('a', 'b', 'c', 'd')").select("parameter_name", "code")
    assert {tuple(r) for r in got.collect()} == {("a", code), ("b", "NEW_B"), ("c", "NEW_A")}
    assert stored.count() == instances.count() + 3
    assert spark.read.parquet(f"{scratch_dir}/rules/rejects").count() == 1


def test_measure_number_needs_one_whole_json_object(spark):
    cases = {'{"measure_number": 3}': 3, '{"measure_number":3} junk': None, '{"measure_number":3},{"measure_number":4}': None,
             '{"measure_number": "3"}': None, '{"measure_number": 2.5}': None, "{}": None, "[3]": None, "": None, None: None,
             '{"x": [1], "measure_number": 7}': 7, '{"measure_number": 3': None, " {\"measure_number\": 5}\n": 5}
    rows = spark.createDataFrame([(k,) for k in cases], "j string").select("j", measure_number("j").alias("n")).collect()
    assert {r.j: r.n for r in rows} == cases


def test_backfill_reaches_only_users_without_notifications(spark):
    t = dt.datetime(2024, 4, 1)
    have = spark.createDataFrame([("n1", "u1", "t", "m", "info", True, t)], schemas.NOTIFICATION)
    users = spark.createDataFrame([("u1", None), ("u2", "o"), ("u2", "p"), ("u3", None)], schemas.SUBSCRIBER)
    templates = spark.createDataFrame([("hello", "Hello", "text", None, 1), ("tips", "Tips", "text", "system", 2)],
                                      "template_key string, title string, message string, type string, position int")
    got = notifications.backfill_notifications(have, users, templates, "2024-04-01 00:00:00").collect()
    assert sorted((r.id, r.type, r.read, r.created_at) for r in got) == sorted(
        (f"{u}-{k}", kind, False, t - dt.timedelta(hours=h)) for u in ("u2", "u3")
        for k, kind, h in (("hello", "info", 1), ("tips", "system", 2)))
