"""SPC rule catalog: advice from rules, listings, validation, and the catalog
updates (upsert, import, template expansion, patch, toggle, delete).

Rule definitions and instances are catalog tables (tens to thousands of rows):
global rankings over them run after they are reduced to catalog size, and new ids
are assigned densely after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.functions import severity_color, severity_label
from spcflow.operators.keys import first_per_key
from spcflow.operators.paging import attach_single_row
from spcflow.operators.patching import delete_keys, patch_rows, toggle_flags
from spcflow.operators.search import search_rows
from spcflow.operators.validation import is_json_object, length_between, validate_rows
from spcflow.session import run_folder
from spcflow.sources import read_table, write_snapshot

INSTANCE_COLUMNS = ["rule_instance_id", "rule_def_id", "scope", "parameter_name", "is_enabled", "severity",
                    "config_json"]
DEFINITION_COLUMNS = ["rule_def_id", "code", "name", "description"]
SCOPES = ["SIGNAL", "QC"]


# --- advice ------------------------------------------------------------------------

def rule_recommendations(instances: DataFrame, definitions: DataFrame, severity: str | None = None,
                         parameter: str | None = None) -> DataFrame:
    """Per definition with an enabled instance passing the filters: highest
    severity as impact, distinct parameters, and a rank by severity (NULL last),
    name and id."""
    i = instances.filter(F.col("is_enabled"))
    if severity == "critical":
        i = i.filter(F.col("severity") == 3)
    elif severity == "warning":
        i = i.filter(F.col("severity") < 3)
    if parameter is not None:
        i = i.filter(F.col("parameter_name") == F.lit(parameter))
    d = definitions.select("rule_def_id", F.col("name").alias("title"))
    per = i.join(d, "rule_def_id", "inner").groupBy("rule_def_id", "title").agg(
        F.max("severity").alias("severity"),
        F.array_sort(F.collect_set("parameter_name")).alias("related_parameters"),
    )
    # Global rank over the catalog-sized per-definition table.
    w = Window.orderBy(F.col("severity").desc_nulls_last(), F.col("title").asc(), F.col("rule_def_id").asc())
    return per.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "rule_def_id", "title", "severity",
        severity_label("severity").alias("impact"), "related_parameters",
    )


def rule_recommendations_job(spark: SparkSession, root: str, severity=None, parameter=None) -> DataFrame:
    return rule_recommendations(read_table(spark, root, "rule_instance"), read_table(spark, root, "rule_definition"),
                                severity, parameter)


RULE_RECOMMENDATIONS_SQL = """
WITH per AS (
  SELECT d.rule_def_id, d.name AS title, max(i.severity) AS severity,
         list_sort(list(DISTINCT i.parameter_name)) AS related_parameters
  FROM rule_instance i JOIN rule_definition d USING (rule_def_id)
  WHERE i.is_enabled GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY severity DESC NULLS LAST, title, rule_def_id) AS INTEGER) AS rank,
       rule_def_id, title, severity,
       CASE severity WHEN 3 THEN 'High Impact' WHEN 2 THEN 'Medium Impact' ELSE 'Low Impact' END AS impact,
       related_parameters
FROM per"""


# --- listings ------------------------------------------------------------------------

SORT_COLUMNS = {"name": "name", "severity": "severity", "scope": "scope", "parameter_name": "parameter_name"}


def rule_order(sort: str = "severity", direction: str = "desc") -> list[Column]:
    c = F.col(SORT_COLUMNS.get(sort, "severity"))
    primary = c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first()
    return [primary, F.col("rule_instance_id").asc()]


def rule_listing(instances: DataFrame, definitions: DataFrame, search: str | None = None, scope: str | None = None,
                 severity: int | None = None, enabled: bool | None = None, rule_instance_id: int | None = None
                 ) -> DataFrame:
    """Instances with their definition and labels, filtered, with the filtered
    total on each row; sort with ``rule_order``."""
    j = instances.join(definitions, "rule_def_id", "inner")
    j = search_rows(j, ["name", "parameter_name"], search, "like")
    if scope is not None:
        j = j.filter(F.col("scope") == F.lit(scope))
    if severity is not None:
        j = j.filter(F.col("severity") == F.lit(severity))
    if enabled is not None:
        j = j.filter(F.col("is_enabled") == F.lit(enabled))
    if rule_instance_id is not None:
        j = j.filter(F.col("rule_instance_id") == F.lit(rule_instance_id))
    out = j.select(
        "rule_instance_id", "rule_def_id", "name", "code", "description", "scope", "parameter_name", "is_enabled",
        "severity", "config_json", severity_label("severity").alias("severity_label"),
        severity_color("severity").alias("severity_color"),
    )
    return attach_single_row(out, out.agg(F.count(F.lit(1)).alias("total")))


def rule_listing_job(spark: SparkSession, root: str, search=None, scope=None, severity=None, enabled=None,
                     sort="severity", direction="desc") -> DataFrame:
    return rule_listing(read_table(spark, root, "rule_instance"), read_table(spark, root, "rule_definition"), search,
                        scope, severity, enabled).orderBy(*rule_order(sort, direction))


RULE_LISTING_SQL = """
SELECT i.rule_instance_id, i.rule_def_id, d.name, d.code, d.description, i.scope, i.parameter_name, i.is_enabled,
       i.severity, i.config_json,
       CASE i.severity WHEN 3 THEN 'High Impact' WHEN 2 THEN 'Medium Impact' ELSE 'Low Impact' END AS severity_label,
       CASE i.severity WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'info' END AS severity_color,
       count(*) OVER () AS total
FROM rule_instance i JOIN rule_definition d USING (rule_def_id)"""


def rule_definition_listing(definitions: DataFrame) -> DataFrame:
    return definitions.select(*DEFINITION_COLUMNS).orderBy("name", "rule_def_id")


def rule_definition_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_definition_listing(read_table(spark, root, "rule_definition"))


RULE_DEFINITION_LISTING_SQL = "SELECT rule_def_id, code, name, description FROM rule_definition"


# --- validation ----------------------------------------------------------------------

def rule_checks() -> list[tuple[str, Column]]:
    """The rule editor's checks, in reporting order. NULL optional fields pass."""
    code, name, desc = F.col("code"), F.col("name"), F.col("description")
    return [
        ("scope", F.col("scope").isin(*SCOPES)),
        ("severity", F.col("severity").between(1, 3)),
        ("parameter_name", length_between("parameter_name", 1, 100)),
        ("name", name.isNull() | length_between("name", 2, 120)),
        ("code", code.isNull() | length_between("code", 2, 60)),
        ("code_format", code.isNull() | code.rlike(r"^[A-Z0-9_]+\z")),
        ("description", desc.isNull() | (F.char_length(desc) <= 500)),
        ("config_json", F.col("config_json").isNull() | is_json_object("config_json")),
        ("definition", (F.coalesce(F.col("rule_def_id"), F.lit(0)) > 0) & F.col("__has_def")
         | (name.isNotNull() & code.isNotNull())),
    ]


def rule_validation(instances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every instance with its definition's code, name and description, validated."""
    d = definitions.select("rule_def_id", "code", "name", "description", F.lit(True).alias("__has_def"))
    c = instances.join(d, "rule_def_id", "left").withColumn("__has_def", F.coalesce("__has_def", F.lit(False)))
    return validate_rows(c, rule_checks()).drop("__has_def")


def rule_validation_job(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Validate the catalog; write rejected rows with reasons; return all rows."""
    v = rule_validation(read_table(spark, root, "rule_instance"), read_table(spark, root, "rule_definition"))
    out = v.select("rule_instance_id", "valid", "reasons")
    path = rejects_path or run_folder(spark, "rule_validation-rejects")
    write_snapshot(v.filter(~F.col("valid")), path)
    return out


RULE_VALIDATION_SQL = """
WITH c AS (
  SELECT i.*, d.code, d.name, d.description, d.rule_def_id IS NOT NULL AS has_def
  FROM rule_instance i LEFT JOIN rule_definition d USING (rule_def_id)
), r AS (
  SELECT rule_instance_id, list_filter([
    CASE WHEN scope IN ('SIGNAL', 'QC') THEN NULL ELSE 'scope' END,
    CASE WHEN severity BETWEEN 1 AND 3 THEN NULL ELSE 'severity' END,
    CASE WHEN length(parameter_name) BETWEEN 1 AND 100 THEN NULL ELSE 'parameter_name' END,
    CASE WHEN name IS NULL OR length(name) BETWEEN 2 AND 120 THEN NULL ELSE 'name' END,
    CASE WHEN code IS NULL OR length(code) BETWEEN 2 AND 60 THEN NULL ELSE 'code' END,
    CASE WHEN code IS NULL OR regexp_full_match(code, '[A-Z0-9_]+') THEN NULL ELSE 'code_format' END,
    CASE WHEN description IS NULL OR length(description) <= 500 THEN NULL ELSE 'description' END,
    CASE WHEN config_json IS NULL OR coalesce(json_type(try(json(config_json))) = 'OBJECT', false) THEN NULL
         ELSE 'config_json' END,
    CASE WHEN (coalesce(rule_def_id, 0) > 0 AND has_def) OR (name IS NOT NULL AND code IS NOT NULL) THEN NULL
         ELSE 'definition' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT rule_instance_id, len(reasons) = 0 AS valid, reasons FROM r"""


# --- catalog updates -----------------------------------------------------------------

def _next_ids(rows: DataFrame, existing: DataFrame, id_col: str, order: list[Column]) -> DataFrame:
    """Dense new ids after the current maximum, in ``order`` (catalog-sized rows)."""
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__base"))
    w = Window.orderBy(*order)
    return attach_single_row(rows, base).withColumn(
        id_col, (F.col("__base") + F.row_number().over(w)).cast(T.LongType())
    ).drop("__base")


def upsert_rule_definitions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """By code: new codes are inserted with new ids; known codes get the batch's
    name and description (NULL description becomes '') and keep their id. Within
    the batch the last row per code (highest ``seq``) wins."""
    last = first_per_key(batch, ["code"], [F.col("seq").desc()]).select(
        "code", F.col("name").alias("__bn"), F.coalesce(F.col("description"), F.lit("")).alias("__bd")
    )
    known = target.join(last, "code", "left").select(
        "rule_def_id", "code", F.coalesce("__bn", "name").alias("name"),
        F.when(F.col("__bn").isNotNull(), F.col("__bd")).otherwise(F.col("description")).alias("description"),
    )
    new = last.join(target.select("code"), "code", "left_anti")
    new = _next_ids(new, target, "rule_def_id", [F.col("code")]).select(
        "rule_def_id", "code", F.col("__bn").alias("name"), F.col("__bd").alias("description")
    )
    return known.unionByName(new)


def import_rules(definitions: DataFrame, instances: DataFrame, batch: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append a batch of rule instances.

    Rows are validated first; valid rows without a definition id upsert their
    definition by code, then take its id. Defaults: enabled, config ``{}``. There
    is no duplicate guard. Returns ``(definitions, instances, rejects)``.
    """
    b = batch.withColumn("__has_def", F.lit(False))
    known = definitions.select("rule_def_id", F.lit(True).alias("__known"))
    b = b.join(known, "rule_def_id", "left").withColumn("__has_def", F.coalesce("__known", F.lit(False))).drop("__known")
    v = validate_rows(b, rule_checks())
    good, bad = v.filter(F.col("valid")), v.filter(~F.col("valid"))
    by_code = good.filter(~((F.coalesce(F.col("rule_def_id"), F.lit(0)) > 0) & F.col("__has_def")))
    new_defs = upsert_rule_definitions(definitions, by_code.select("seq", "code", "name", "description"))
    codes = new_defs.select(F.col("code").alias("__code"), F.col("rule_def_id").alias("__def"))
    g = good.join(codes, good["code"] == codes["__code"], "left")
    g = g.withColumn("rule_def_id", F.when((F.coalesce(F.col("rule_def_id"), F.lit(0)) > 0) & F.col("__has_def"),
                                           F.col("rule_def_id")).otherwise(F.col("__def")))
    rows = g.select(
        "seq", "rule_def_id", "scope", "parameter_name", F.coalesce("is_enabled", F.lit(True)).alias("is_enabled"),
        "severity", F.coalesce("config_json", F.lit("{}")).alias("config_json"),
    )
    rows = _next_ids(rows, instances, "rule_instance_id", [F.col("seq")]).select(*INSTANCE_COLUMNS)
    return new_defs, instances.select(*INSTANCE_COLUMNS).unionByName(rows), bad.drop("__has_def")


def expand_rule_instances(instances: DataFrame, definitions: DataFrame, templates: DataFrame) -> DataFrame:
    """New instances: one per template parameter whose (definition, scope,
    parameter) has no instance yet; templates of unknown codes add nothing."""
    t = templates.select("code", "scope", F.explode("parameters").alias("parameter_name"), "severity", "config_json")
    t = t.join(definitions.select("code", "rule_def_id"), "code", "inner")
    t = first_per_key(t, ["rule_def_id", "scope", "parameter_name"], [F.col("code"), F.col("severity").desc()])
    fresh = t.join(instances.select("rule_def_id", "scope", "parameter_name"),
                   ["rule_def_id", "scope", "parameter_name"], "left_anti")
    fresh = fresh.withColumn("is_enabled", F.lit(True))
    return _next_ids(fresh, instances, "rule_instance_id",
                     [F.col("code"), F.col("parameter_name")]).select(*INSTANCE_COLUMNS)


def patch_rules(instances: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates (``seq``, ``rule_instance_id`` and any of the editable
    fields; NULL means not supplied). Returns the new table and patches for
    unknown ids or with no field supplied."""
    fields = [c for c in ("scope", "parameter_name", "is_enabled", "severity", "config_json") if c in patches.columns]
    known = patches.join(instances.select("rule_instance_id"), "rule_instance_id", "left_semi")
    supplied = F.greatest(*[F.col(f).isNotNull() for f in fields]) if len(fields) > 1 else F.col(fields[0]).isNotNull()
    rejects = patches.join(instances.select("rule_instance_id"), "rule_instance_id", "left_anti").withColumn(
        "reason", F.lit("unknown id")
    ).unionByName(known.filter(~supplied).withColumn("reason", F.lit("empty patch")))
    return patch_rows(instances, known, "rule_instance_id", "seq", fields), rejects


def toggle_rules(instances: DataFrame, toggles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flip ``is_enabled`` once per toggle request; unknown ids are rejected."""
    known = toggles.join(instances.select("rule_instance_id"), "rule_instance_id", "left_semi")
    rejects = toggles.join(instances.select("rule_instance_id"), "rule_instance_id", "left_anti")
    return toggle_flags(instances, known, "rule_instance_id", "is_enabled"), rejects


def delete_rules(definitions: DataFrame, instances: DataFrame, instance_ids: DataFrame, definition_ids: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """Remaining instances (not listed, and not of a listed definition) and the
    remaining definitions."""
    i = delete_keys(instances, instance_ids, "rule_instance_id")
    i = delete_keys(i, definition_ids, "rule_def_id")
    return i, delete_keys(definitions, definition_ids, "rule_def_id")
