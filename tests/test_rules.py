import pytest

from spcflow import schemas
from spcflow.plans import rules as rl
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows

CASES = [
    (rl.rule_recommendations_job, rl.RULE_RECOMMENDATIONS_SQL),
    (rl.rule_listing_job, rl.RULE_LISTING_SQL),
    (rl.rule_definition_listing_job, rl.RULE_DEFINITION_LISTING_SQL),
    (rl.rule_validation_job, rl.RULE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_reports_match_sql(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck_connection(sf001), sql)
    assert diff_rows(got, want) is None, diff_rows(got, want)


def _catalog(spark):
    defs = spark.createDataFrame(
        [(1, "SIGMA", "Sigma", "d"), (2, "CAL", "Calibration", None), (3, "bad code", "Odd", "")],
        schemas.RULE_DEFINITION,
    )
    inst = spark.createDataFrame(
        [
            (10, 1, "SIGNAL", "temperature", True, 3, "{}"),
            (11, 1, "SIGNAL", "pressure", True, 2, "[]"),
            (12, 2, "signal", "humidity", False, 0, None),
            (13, 2, "QC", "cd_width_nm", True, None, "{bad"),
            (14, 9, "QC", "x" * 101, True, 2, '{"a": 1}'),
            (15, 3, "QC", "overlay_nm", None, 1, "{}"),
        ],
        schemas.RULE_INSTANCE,
    )
    return defs, inst


def test_rule_validation_reasons(spark):
    defs, inst = _catalog(spark)
    got = {r.rule_instance_id: r.reasons for r in rl.rule_validation(inst, defs).collect()}
    assert got[10] == []
    assert got[11] == ["config_json"]
    assert got[12] == ["scope", "severity"]
    assert got[13] == ["severity", "config_json"]
    assert got[14] == ["parameter_name", "definition"]
    assert got[15] == ["code_format"]


def test_recommendation_filters_lower_the_maximum(spark):
    defs, inst = _catalog(spark)
    rows = rl.rule_recommendations(inst, defs, severity="warning").collect()
    # instance 15 has a NULL enabled flag and 13 a NULL severity: neither passes
    assert [(r.rule_def_id, r.severity, r.impact) for r in rows] == [(1, 2, "Medium Impact")]
    rows = rl.rule_recommendations(inst, defs).collect()
    assert [(r.rank, r.rule_def_id, r.severity, r.impact, r.related_parameters) for r in rows] == [
        (1, 1, 3, "High Impact", ["pressure", "temperature"]), (2, 2, None, "Low Impact", ["cd_width_nm"])]


def test_toggle_twice_cancels_and_rejects_unknown(spark):
    _, inst = _catalog(spark)
    toggles = spark.createDataFrame([(10,), (10,), (11,), (99,), (15,)], "rule_instance_id long")
    new, rejects = rl.toggle_rules(inst, toggles)
    got = {r.rule_instance_id: r.is_enabled for r in new.collect()}
    assert got == {10: True, 11: False, 12: False, 13: True, 14: True, 15: None}
    assert [r.rule_instance_id for r in rejects.collect()] == [99]


def test_delete_cascades(spark):
    defs, inst = _catalog(spark)
    ids = spark.createDataFrame([(10,), (10,), (77,)], "rule_instance_id long")
    dids = spark.createDataFrame([(2,)], "rule_def_id long")
    i, d = rl.delete_rules(defs, inst, ids, dids)
    assert sorted(r.rule_instance_id for r in i.collect()) == [11, 14, 15]
    assert sorted(r.rule_def_id for r in d.collect()) == [1, 3]


def test_upsert_keeps_ids_and_inserts(spark):
    defs, _ = _catalog(spark)
    batch = spark.createDataFrame(
        [(1, "CAL", "Calibration v2", None), (2, "NEW_ONE", "New", "n"), (3, "CAL", "Calibration v3", "x")],
        "seq long, code string, name string, description string",
    )
    got = {r.code: (r.rule_def_id, r.name, r.description) for r in rl.upsert_rule_definitions(defs, batch).collect()}
    assert got["CAL"] == (2, "Calibration v3", "x")
    assert got["NEW_ONE"] == (4, "New", "n")
    assert got["SIGMA"] == (1, "Sigma", "d")


def test_patch_last_value_per_field(spark):
    _, inst = _catalog(spark)
    patches = spark.createDataFrame(
        [(1, 10, None, None, 1, '{"w": 1}'), (2, 10, None, False, None, None), (3, 10, None, None, 2, None),
         (4, 99, None, True, None, None), (5, 11, None, None, None, None)],
        "seq long, rule_instance_id long, parameter_name string, is_enabled boolean, severity int, config_json string",
    )
    new, rejects = rl.patch_rules(inst, patches)
    r = {x.rule_instance_id: x for x in new.collect()}[10]
    assert (r.is_enabled, r.severity, r.config_json, r.parameter_name) == (False, 2, '{"w": 1}', "temperature")
    assert sorted(x.reason for x in rejects.collect()) == ["empty patch", "unknown id"]


def test_expand_templates_skips_existing(spark):
    defs, inst = _catalog(spark)
    templates = spark.createDataFrame(
        [("SIGMA", "SIGNAL", ["temperature", "flow_speed"], 3, "{}"), ("NOPE", "QC", ["a"], 1, "{}")],
        schemas.RULE_TEMPLATE,
    )
    rows = rl.expand_rule_instances(inst, defs, templates).collect()
    assert [(r.rule_instance_id, r.rule_def_id, r.parameter_name, r.is_enabled) for r in rows] == [
        (16, 1, "flow_speed", True)]


def test_rule_evaluation_small_case(spark):
    import datetime as dt
    from decimal import Decimal

    from spcflow.plans.evaluation import rule_evaluation

    base = dt.datetime(2024, 1, 1)
    defs = spark.createDataFrame(
        [(1, "SIGMA_EXCURSION", "Sigma", None), (7, "RUN_OF_SEVEN", "Run", None), (8, "TREND_SIX", "Trend", None)],
        schemas.RULE_DEFINITION,
    )
    inst = spark.createDataFrame(
        [(10, 1, "SIGNAL", "temp", True, 3, '{"window": 4, "sigma_threshold": 2.0}'),
         (11, 7, "SIGNAL", "temp", True, 2, "{}"),
         (12, 8, "SIGNAL", "temp", True, 1, "{}"),
         (13, 1, "SIGNAL", "temp", False, 3, "{}")],
        schemas.RULE_INSTANCE,
    )
    # 10, 10.1, 9.9, 10, then a spike, then a rising run of seven
    values = ["10.0", "10.1", "9.9", "10.0", "30.0", "1", "2", "3", "4", "5", "6", "7"]
    sig = spark.createDataFrame(
        [(i + 1, 1, base + dt.timedelta(minutes=i), "temp", Decimal(v), "C") for i, v in enumerate(values)],
        schemas.MACHINE_SIGNAL,
    )
    empty = {n: spark.createDataFrame([], getattr(schemas, n.upper())) for n in
             ("qc_inspection", "qc_test_result", "spec_limit", "machine", "maintenance_event")}
    det = rule_evaluation(inst, defs, sig, empty["qc_inspection"], empty["qc_test_result"], empty["spec_limit"],
                          empty["machine"], empty["maintenance_event"], "2024-01-02 00:00:00").collect()
    by = {}
    for d in det:
        by.setdefault(d.rule_instance_id, []).append(int(d.subject))
    assert 5 in by[10]  # the spike is beyond 2 sigma of the four before it
    assert 13 not in by  # disabled
    assert sorted(by[12]) == [11, 12]  # readings 6..11 and 7..12 rise five steps in a row
    # the series mean is 98 / 12: readings 6..12 all lie below it, one run of seven
    assert by[11] == [12]
