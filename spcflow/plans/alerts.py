"""Alert documents: counts, listings, overview buckets, daily backlog, actions,
bulk acknowledgement, and advice ranked against active alerts.

An alert document is active when ``active`` is true or absent (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.operators.keys import first_per_key, normalized
from spcflow.operators.nesting import numbered
from spcflow.operators.numbering import number_rows
from spcflow.operators.sizing import broadcast_if_small
from spcflow.sources import read_table

# Overview tiers and their fixed subtitles.
TIERS = [("critical", "Requires immediate attention"), ("warning", "Monitoring required")]
MEMBER_TYPE = "array<struct<id:int,name:string>>"


def is_active() -> Column:
    return F.coalesce(F.col("active"), F.lit(True))


# --- counts and listings ---------------------------------------------------------------

def alert_summary(alert_docs: DataFrame) -> DataFrame:
    """One row: active critical and active warning documents (a single scan)."""
    return alert_docs.agg(
        F.count_if(is_active() & (F.col("severity") == "critical")).alias("critical"),
        F.count_if(is_active() & (F.col("severity") == "warning")).alias("warning"),
    )


def alert_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_summary(read_table(spark, root, "alert_doc"))


ALERT_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE coalesce(active, true) AND severity = 'critical') AS critical,
       count(*) FILTER (WHERE coalesce(active, true) AND severity = 'warning') AS warning
FROM alert_doc"""


def alert_order() -> list[Column]:
    sev = F.when(F.col("severity") == "critical", 0).when(F.col("severity") == "warning", 1).otherwise(2)
    return [sev, F.col("name"), F.col("id")]


def alert_listing(alert_docs: DataFrame, severity: str | None = None, active: bool | None = None) -> DataFrame:
    """Filtered documents with ``active`` defaulted to true; sort with ``alert_order``."""
    r = alert_docs.withColumn("active", is_active())
    if severity is not None:
        r = r.filter(F.col("severity") == F.lit(severity))
    if active is not None:
        r = r.filter(F.col("active") == F.lit(active))
    return r.select("id", "name", "severity", "active", "created_at")


def alert_listing_job(spark: SparkSession, root: str, severity=None, active=None) -> DataFrame:
    return alert_listing(read_table(spark, root, "alert_doc"), severity, active).orderBy(*alert_order())


ALERT_LISTING_SQL = "SELECT id, name, severity, coalesce(active, true) AS active, created_at FROM alert_doc"


# --- overview buckets -----------------------------------------------------------------

def _buckets(members: DataFrame, count_name: str) -> DataFrame:
    """Both tiers always, with subtitles, member counts and numbered members in
    name order, then id. ``members`` has columns tier, name, id."""
    spark = members.sparkSession
    tiers = spark.createDataFrame(TIERS, "tier string, subtitle string")
    agg = members.groupBy("tier").agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_sort(F.collect_list(F.struct("name", "id"))).alias("__m"),
    )
    out = tiers.join(agg, "tier", "left")
    return out.select(
        "tier", "subtitle", F.coalesce(F.col(count_name), F.lit(0)).alias(count_name),
        F.coalesce(numbered(F.transform("__m", lambda x: x["name"])), F.array().cast(MEMBER_TYPE)).alias("members"),
    )


def open_alert_overview(alert_docs: DataFrame) -> DataFrame:
    """Newest open alert per name decides that name's tier."""
    open_docs = alert_docs.filter(is_active())
    newest = first_per_key(open_docs, ["name"], [F.col("created_at").desc(), F.col("id").desc()])
    tier = F.when(F.col("severity") == "critical", "critical").otherwise("warning")
    return _buckets(newest.select(tier.alias("tier"), "name", F.lit(None).cast("string").alias("id")),
                    "parameter_count")


def open_alert_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return open_alert_overview(read_table(spark, root, "alert_doc"))


OPEN_ALERT_OVERVIEW_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY created_at DESC, id DESC) AS rn
    FROM alert_doc WHERE coalesce(active, true)
  ) WHERE rn = 1
), m AS (
  SELECT CASE WHEN severity = 'critical' THEN 'critical' ELSE 'warning' END AS tier, name FROM newest
), agg AS (
  SELECT tier, count(*) AS n, list(name ORDER BY name) AS names FROM m GROUP BY tier
), tiers AS (SELECT * FROM (VALUES ('critical', 'Requires immediate attention'), ('warning', 'Monitoring required')) t(tier, subtitle))
SELECT t.tier, t.subtitle, coalesce(a.n, 0) AS parameter_count,
       coalesce([struct_pack(id := CAST(i AS INTEGER), name := a.names[i]) FOR i IN range(1, len(a.names) + 1)], []) AS members
FROM tiers t LEFT JOIN agg a USING (tier)"""


def active_alert_members(alert_docs: DataFrame) -> DataFrame:
    """One row per active critical or warning document: tier, position, name and id. Positions
    count from 1 in each tier by name, then id."""
    active = alert_docs.filter(is_active() & F.col("severity").isin("critical", "warning"))
    return number_rows(active.select(F.col("severity").alias("tier"), "name", "id"), [F.col("name"), F.col("id")], ["tier"]) \
        .select("tier", "position", "name", "id")


def active_alert_members_job(spark: SparkSession, root: str) -> DataFrame:
    return active_alert_members(read_table(spark, root, "alert_doc"))


ACTIVE_ALERT_MEMBERS_SQL = """
SELECT severity AS tier, row_number() OVER (PARTITION BY severity ORDER BY name, id) AS position, name, id
FROM alert_doc WHERE coalesce(active, true) AND severity IN ('critical', 'warning')"""


def active_alert_overview(alert_docs: DataFrame) -> DataFrame:
    """The members of both tiers as one array each, for displays that want them so. An array
    grows with its tier; ``active_alert_members`` has the same rows without that limit."""
    members = active_alert_members(alert_docs).groupBy("tier").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_list(F.struct(F.col("position").cast("int").alias("id"), "name"))).alias("members"))
    tiers = alert_docs.sparkSession.createDataFrame(TIERS, "tier string, subtitle string")
    return tiers.join(members, "tier", "left").select(
        "tier", "subtitle", F.coalesce("alert_count", F.lit(0)).alias("alert_count"),
        F.coalesce("members", F.array().cast(MEMBER_TYPE)).alias("members"))


def active_alert_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return active_alert_overview(read_table(spark, root, "alert_doc"))


ACTIVE_ALERT_OVERVIEW_SQL = """
WITH agg AS (
  SELECT severity AS tier, count(*) AS n, list(name ORDER BY name, id) AS names
  FROM alert_doc WHERE coalesce(active, true) AND severity IN ('critical', 'warning') GROUP BY severity
), tiers AS (SELECT * FROM (VALUES ('critical', 'Requires immediate attention'), ('warning', 'Monitoring required')) t(tier, subtitle))
SELECT t.tier, t.subtitle, coalesce(a.n, 0) AS alert_count,
       coalesce([struct_pack(id := CAST(i AS INTEGER), name := a.names[i]) FOR i IN range(1, len(a.names) + 1)], []) AS members
FROM tiers t LEFT JOIN agg a USING (tier)"""


# --- daily backlog -------------------------------------------------------------------

def alert_backlog_daily(alert_docs: DataFrame) -> DataFrame:
    """Per UTC day, severity and normalized name: raised and still-active counts."""
    return alert_docs.groupBy(F.to_date("created_at").alias("day"), "severity", normalized("name").alias("name")).agg(
        F.count(F.lit(1)).alias("raised"), F.count_if(is_active()).alias("still_active")
    )


def alert_backlog_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_backlog_daily(read_table(spark, root, "alert_doc"))


ALERT_BACKLOG_DAILY_SQL = r"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, severity,
       lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
       count(*) AS raised, count(*) FILTER (WHERE coalesce(active, true)) AS still_active
FROM alert_doc GROUP BY 1, 2, 3"""


# --- actions -----------------------------------------------------------------------

ACTION_EFFECT = {"acknowledge": False, "resolve": False, "reopen": True}


def apply_alert_actions(alert_docs: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per alert, the valid action with the highest ``seq`` sets ``active``
    (acknowledge and resolve clear it, reopen sets it). Returns the new table and
    the rejected actions with a reason."""
    ids = alert_docs.select(F.col("id").alias("__id"))
    known_action = F.col("action").isin(*ACTION_EFFECT)
    a = actions.join(ids, actions["id"] == ids["__id"], "left")
    reason = F.when(F.col("__id").isNull(), "unknown id").when(~F.coalesce(known_action, F.lit(False)), "unknown action")
    a = a.withColumn("reason", reason)
    rejects = a.filter(F.col("reason").isNotNull()).select("seq", "id", "action", "reason")
    valid = a.filter(F.col("reason").isNull())
    effect = F.when(F.col("action") == "reopen", True).otherwise(False)
    last = valid.groupBy("id").agg(F.max_by(effect, F.col("seq")).alias("__active"))
    new = alert_docs.join(last, "id", "left").select(
        "id", "name", "severity",
        F.when(F.col("__active").isNotNull(), F.col("__active")).otherwise(F.col("active")).alias("active"),
        "created_at",
    )
    return new, rejects


def bulk_acknowledge(alert_docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deactivate the listed alerts. Returns a one-row count of listed alerts that
    were active before, and the updated table."""
    listed = ids.select(F.col("id").alias("__id")).filter(F.col("__id").isNotNull()).distinct().withColumn(
        "__listed", F.lit(True)
    )
    j = alert_docs.join(listed, alert_docs["id"] == listed["__id"], "left")
    hit = F.coalesce(F.col("__listed"), F.lit(False))
    count = j.agg(F.count_if(hit & is_active()).alias("acknowledged"))
    new = j.select("id", "name", "severity", F.when(hit, F.lit(False)).otherwise(F.col("active")).alias("active"),
                   "created_at")
    return count, new


# --- advice from documents ------------------------------------------------------------

def match_recommendations(recommendations: DataFrame, alert_docs: DataFrame, severity: str | None = None,
                          parameter: str | None = None, require_alert: bool = False) -> DataFrame:
    """Active recommendations related to an active alert of that severity and, if
    given, related to that parameter. Without a severity, advice with no alert at
    all is kept too, unless ``require_alert`` asks for a related active alert of
    any severity."""
    rec = recommendations.filter(F.coalesce(F.col("active"), F.lit(True)))
    if parameter is not None:
        rec = rec.filter(F.array_contains(F.coalesce("related_parameters", F.array().cast("array<string>")),
                                          F.lit(parameter)))
    if severity is None and not require_alert:
        return rec
    wanted = is_active() if severity is None else is_active() & (F.col("severity") == F.lit(severity))
    names = alert_docs.filter(wanted).select(F.col("name").alias("__alert")).distinct()
    pairs = rec.select("id", F.explode("related_parameters").alias("__p"))
    hits = pairs.join(broadcast_if_small(names), pairs["__p"] == names["__alert"], "left_semi").select("id").distinct()
    return rec.join(hits, "id", "left_semi")


def rank_recommendations(matched: DataFrame, alert_docs: DataFrame) -> DataFrame:
    """Rank by impact, then whether the advice touches any active critical alert,
    then sort order (then id); ranks count from 1 after filtering."""
    crit = alert_docs.filter(is_active() & (F.col("severity") == "critical")).select(
        F.col("name").alias("__alert")).distinct()
    pairs = matched.select("id", F.explode("related_parameters").alias("__p"))
    touched = pairs.join(broadcast_if_small(crit), pairs["__p"] == crit["__alert"], "left_semi").select(
        "id").distinct().withColumn("touches_critical", F.lit(True))
    r = matched.join(touched, "id", "left").withColumn("touches_critical",
                                                       F.coalesce("touches_critical", F.lit(False)))
    impact = F.when(F.col("impact") == "High Impact", 3).when(F.col("impact") == "Medium Impact", 2) \
        .when(F.col("impact") == "Low Impact", 1).otherwise(0)
    order = [impact.desc(), F.col("touches_critical").desc(), F.coalesce("sort_order", F.lit(0)), F.col("id")]
    return number_rows(r, order, name="rank").select(
        F.col("rank").cast("int").alias("rank"), "id", "title", "impact", "related_parameters", "sort_order", "touches_critical")


def document_recommendations_job(spark: SparkSession, root: str, severity: str | None = None,
                                 parameter: str | None = None) -> DataFrame:
    """Active advice in the order it is shown."""
    docs = read_table(spark, root, "alert_doc")
    matched = match_recommendations(read_table(spark, root, "recommendation"), docs, severity, parameter)
    return rank_recommendations(matched, docs).select("rank", "id", "title", "impact", "touches_critical")


DOCUMENT_RECOMMENDATIONS_SQL = """
WITH r AS (
  SELECT *, coalesce(list_has_any(related_parameters, (
    SELECT list(DISTINCT name) FROM alert_doc WHERE coalesce(active, true) AND severity = 'critical')), false) AS touches_critical
  FROM recommendation WHERE coalesce(active, true)
)
SELECT CAST(row_number() OVER (ORDER BY CASE impact WHEN 'High Impact' THEN 0 WHEN 'Medium Impact' THEN 1
         WHEN 'Low Impact' THEN 2 ELSE 3 END, touches_critical DESC, coalesce(sort_order, 0), id) AS INTEGER) AS rank,
       id, title, impact, touches_critical
FROM r"""


# --- relational alerts (raised from rule detections) -------------------------------------

def open_alerts(alert_rows: DataFrame, detections: DataFrame, instances: DataFrame) -> DataFrame:
    """``OPEN`` alerts with the parameter and severity of the rule instance that
    raised them; disabled rules still count. The detection and instance tables
    are joined on their keys (the instance side is catalog-sized)."""
    a = alert_rows.filter(F.col("status") == "OPEN")
    j = a.join(detections.select("detection_id", "rule_instance_id"), "detection_id", "inner")
    inst = broadcast_if_small(instances.select("rule_instance_id", "parameter_name", "severity"))
    return j.join(inst, "rule_instance_id", "inner")


def latest_open_alerts(open_rows: DataFrame) -> DataFrame:
    """The newest open alert per parameter (created_at, then alert_id)."""
    return first_per_key(open_rows, ["parameter_name"], [F.col("created_at").desc(), F.col("alert_id").desc()])


def alert_overview(latest: DataFrame) -> DataFrame:
    """Critical (severity 3) and warning (anything else) buckets of parameters."""
    tier = F.when(F.col("severity") == 3, "critical").otherwise("warning")
    return _buckets(latest.select(tier.alias("tier"), F.col("parameter_name").alias("name"),
                                  F.lit(None).cast("string").alias("id")), "parameter_count")
