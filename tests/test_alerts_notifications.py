import datetime as dt

import pytest
from pyspark.sql import functions as F

from spcflow import schemas
from spcflow.operators.numbering import number_rows
from spcflow.plans import alerts as al
from spcflow.plans import notifications as nt
from spcflow.sources import read_table
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows

CASES = [
    (al.alert_summary_job, al.ALERT_SUMMARY_SQL),
    (al.alert_listing_job, al.ALERT_LISTING_SQL),
    (al.open_alert_overview_job, al.OPEN_ALERT_OVERVIEW_SQL),
    (al.active_alert_overview_job, al.ACTIVE_ALERT_OVERVIEW_SQL),
    (al.active_alert_members_job, al.ACTIVE_ALERT_MEMBERS_SQL),
    (al.document_recommendations_job, al.DOCUMENT_RECOMMENDATIONS_SQL),
    (al.alert_backlog_daily_job, al.ALERT_BACKLOG_DAILY_SQL),
    (nt.recent_notifications_job, nt.RECENT_NOTIFICATIONS_SQL),
    (nt.unread_counts_job, nt.UNREAD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck_connection(sf001), sql)
    assert diff_rows(got, want) is None, diff_rows(got, want)


T0 = dt.datetime(2024, 1, 1)


def _docs(spark):
    return spark.createDataFrame(
        [
            ("a1", "temp", "critical", True, T0),
            ("a2", "temp", "warning", None, T0 + dt.timedelta(hours=1)),  # newer warning hides the critical
            ("a3", "flow", "critical", False, T0),  # closed
            ("a4", "Flow", "critical", True, T0),
            ("a5", "zeta", "other", True, T0),
        ],
        schemas.ALERT_DOC,
    )


def test_open_overview_newest_decides(spark):
    rows = {r.tier: r for r in al.open_alert_overview(_docs(spark)).collect()}
    assert rows["critical"].parameter_count == 1
    assert [(m.id, m.name) for m in rows["critical"].members] == [(1, "Flow")]
    assert [(m.id, m.name) for m in rows["warning"].members] == [(1, "temp"), (2, "zeta")]


def test_active_overview_counts_alerts_and_keeps_empty_tiers(spark):
    docs = _docs(spark).filter("severity <> 'critical'")
    rows = {r.tier: r for r in al.active_alert_overview(docs).collect()}
    assert rows["critical"].alert_count == 0 and rows["critical"].members == []
    assert rows["warning"].alert_count == 1


def test_members_table_and_arrays_agree(spark, sf0001):
    docs = read_table(spark, sf0001, "alert_doc")
    rows = {}
    for r in al.active_alert_members(docs).orderBy("position").collect():
        rows.setdefault(r.tier, []).append((r.position, r.name))
    arrays = {r.tier: [(m.id, m.name) for m in r.members] for r in al.active_alert_overview(docs).collect()}
    assert arrays == rows and len(rows) == 2


def test_rows_are_numbered_across_partitions(spark):
    table = spark.range(1000).repartition(7).select("id", (F.col("id") % 3).alias("g"), F.lit("x").alias("note")) \
        .withColumn("g", F.when(F.col("g") > 0, F.col("g")))
    numbered = number_rows(table, [F.col("id").desc()])
    assert {r.id: r.position for r in numbered.collect()} == {i: 1000 - i for i in range(1000)}
    groups = number_rows(table, [F.col("id")], ["g"], "n").collect()
    assert all(r.n == r.id // 3 + 1 for r in groups) and len(groups) == 1000
    assert number_rows(table.where("false"), [F.col("id")], ["g"]).count() == 0


def test_actions_last_wins_and_rejects(spark):
    actions = spark.createDataFrame(
        [(1, "a1", "acknowledge"), (2, "a1", "reopen"), (3, "a3", "reopen"), (4, "a3", "resolve"),
         (5, "zz", "reopen"), (6, "a2", "close")],
        schemas.ALERT_ACTION,
    )
    new, rejects = al.apply_alert_actions(_docs(spark), actions)
    got = {r.id: r.active for r in new.collect()}
    assert got == {"a1": True, "a2": None, "a3": False, "a4": True, "a5": True}
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(5, "unknown id"), (6, "unknown action")]


def test_bulk_acknowledge_counts_active_once(spark):
    ids = spark.createDataFrame([("a2",), ("a2",), ("a3",), ("nope",)], "id string")
    count, new = al.bulk_acknowledge(_docs(spark), ids)
    assert count.collect()[0].acknowledged == 1
    assert {r.id: r.active for r in new.collect()}["a2"] is False


def test_receipts_need_matching_owner(spark):
    n = spark.createDataFrame(
        [("n1", "u1", "t", "m", None, False, T0), ("n1", "u1", "t", "m", None, False, T0),
         ("n2", "u2", "t", "m", "info", None, T0), ("n3", "u2", "t", "m", "info", False, T0),
         ("n4", "u3", "t", "m", "info", False, T0)],
        schemas.NOTIFICATION,
    )
    receipts = spark.createDataFrame([("u9", "n1"), ("u2", None), ("u3", "n4")], schemas.READ_RECEIPT)
    got = {r.id: r.read for r in nt.mark_notifications_read(n, receipts).collect()}
    assert got == {"n1": False, "n2": True, "n3": True, "n4": True}


def test_routing_audiences(spark):
    subs = spark.createDataFrame([("u1", "o1"), ("u2", "o1"), ("u3", None)], schemas.SUBSCRIBER)
    # u1 subscribed twice; a message without a target and one to an unknown user reach nobody
    subs = subs.unionByName(subs.filter("user_id = 'u1'"))
    ev = spark.createDataFrame(
        [(1, T0, "message", "u3", None, "user", "x", "{}"), (2, T0, "message", None, "o1", "org", "x", "{}"),
         (3, T0, "message", None, None, "all", "x", None), (4, T0, "message", "nobody", None, "user", "x", "{}"),
         (5, T0, "message", None, None, "org", "x", "{}")],
        "event_id long, created_at timestamp, kind string, user_id string, org_id string, audience string, type string, "
        "payload string",
    )
    got = sorted((r.event_id, r.user_id) for r in nt.route_events(ev, subs).collect())
    assert got == [(1, "u3"), (2, "u1"), (2, "u2"), (3, "u1"), (3, "u2"), (3, "u3")]


def test_document_recommendation_ranking(spark):
    docs = _docs(spark)
    rec = spark.createDataFrame(
        [("r1", "Fix temp", "High Impact", ["temp"], 2, True, T0),
         ("r2", "Check flow", "High Impact", ["Flow"], 3, True, T0),
         ("r3", "Misc", "Low Impact", [], 0, True, T0),
         ("r4", "Old", "High Impact", ["temp"], 0, False, T0)],
        schemas.RECOMMENDATION,
    )
    ranked = al.rank_recommendations(al.match_recommendations(rec, docs), docs).collect()
    # r2 touches an active critical alert (Flow); r1's temp alert a1 is also active critical
    assert [(r.rank, r.id) for r in ranked] == [(1, "r1"), (2, "r2"), (3, "r3")]
    warn = al.match_recommendations(rec, docs, severity="warning").collect()
    assert [r.id for r in warn] == ["r1"]
    related = al.match_recommendations(rec, docs, require_alert=True).collect()
    assert sorted(r.id for r in related) == ["r1", "r2"]  # r3 relates to no alert


def test_relational_overview_newest_alert_decides(spark):
    inst = spark.createDataFrame(
        [(1, 1, "SIGNAL", "temp", False, 3, "{}"), (2, 1, "SIGNAL", "temp", True, 1, "{}"),
         (3, 1, "SIGNAL", "flow", True, 3, "{}")], schemas.RULE_INSTANCE)
    det = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, 3)], "detection_id long, rule_instance_id long")
    rows = spark.createDataFrame(
        [(100, 10, "OPEN", "m", T0), (101, 11, "OPEN", "m", T0 + dt.timedelta(hours=1)),
         (102, 12, "CLOSED", "m", T0), (103, 13, "OPEN", "m", T0)],
        "alert_id long, detection_id long, status string, message string, created_at timestamp")
    latest = al.latest_open_alerts(al.open_alerts(rows, det, inst))
    got = {r.tier: [(m.id, m.name) for m in r.members] for r in al.alert_overview(latest).collect()}
    # the newer low-severity alert on temp hides the disabled rule's critical one
    assert got == {"critical": [(1, "flow")], "warning": [(1, "temp")]}


def test_unread_counts_zero_for_subscribers_without_notifications(spark):
    n = spark.createDataFrame([("n1", "u1", "t", "m", None, None, T0)], schemas.NOTIFICATION)
    subs = spark.createDataFrame([("u1", None), ("u2", "o")], schemas.SUBSCRIBER)
    assert sorted(tuple(r) for r in nt.unread_counts(n, subs).collect()) == [("u1", 1), ("u2", 0)]
