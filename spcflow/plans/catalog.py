"""Machine key checks, quality parameter catalog and source precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.operators.keys import key_conflicts, normalized, resolve_keys
from spcflow.sources import read_table


def machine_key_conflicts(machines: DataFrame) -> DataFrame:
    """Machines whose (site, trimmed lower-case name) belongs to another id too."""
    out = key_conflicts(machines, [F.col("site_id"), normalized("name")], "machine_id")
    return out.select("machine_id", "site_id", "name", "other_ids")


def machine_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_key_conflicts(read_table(spark, root, "machine"))


MACHINE_KEY_CONFLICTS_SQL = r"""
WITH m AS (SELECT machine_id, site_id, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k FROM machine)
SELECT a.machine_id, a.site_id, a.name, list_sort(list(DISTINCT b.machine_id)) AS other_ids
FROM m a JOIN m b ON a.site_id = b.site_id AND a.k = b.k AND a.machine_id <> b.machine_id
GROUP BY 1, 2, 3"""


def machine_key_resolution(refs: DataFrame, machines: DataFrame) -> DataFrame:
    """``refs`` has ``seq`` and ``ref``; one row per reference."""
    return resolve_keys(refs, machines, "ref", "machine_id", "name").select("seq", "ref", "machine_id", "resolved")


# Parameter catalogs in order of precedence.
PARAMETER_SOURCES = ["relational", "document"]


def quality_parameters(parameters: DataFrame, sources: list[str] = PARAMETER_SOURCES) -> DataFrame:
    """Active parameters with limits, target and stored status, all from the first source
    that has any; catalogs aren't mixed, since they hold other values for the same names."""
    listed = parameters.where(F.coalesce("active", F.lit(True)) & F.col("source").isin(sources))
    order = F.array_position(F.array(*[F.lit(s) for s in sources]), F.col("source"))
    # One row, so the join broadcasts it.
    first = listed.agg(F.min_by("source", order).alias("source"))
    return listed.join(F.broadcast(first), "source", "left_semi").select(
        "id", "source", "name", "category", F.coalesce("unit", F.lit("")).alias("unit"), "lsl", "usl", "lcl", "ucl",
        "target", "status", "last_updated")


def quality_parameter_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_parameters(read_table(spark, root, "quality_parameter")).orderBy("category", "name", "id")


QUALITY_PARAMETER_LISTING_SQL = """
WITH listed AS (SELECT * FROM quality_parameter WHERE coalesce(active, true) AND source IN ('relational', 'document'))
SELECT id, source, name, category, coalesce(unit, '') AS unit, lsl, usl, lcl, ucl, target, status, last_updated
FROM listed WHERE source = (SELECT max(source) FROM listed)"""
