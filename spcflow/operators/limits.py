"""Attach specification and control limits to series or readings.

A limit row applies to a (machine, parameter) when its ``parameter_name`` equals
the signal name and its ``machine_id`` equals the machine or is NULL (global).
Spec rows are current only while ``effective_to`` is NULL; baselines have no
validity. A machine's own limit does not override a global one: both apply.

The join is split into a global part (equi-join on the name) and a machine part
(equi-join on machine and name), so no OR condition forces a nested-loop or a
shuffle on the name alone, which would put every series of one signal into one
task. Both limit sides are catalog-sized and broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow.operators.sizing import broadcast_if_small


def current_specs(spec_limit: DataFrame) -> DataFrame:
    return spec_limit.filter(F.col("effective_to").isNull()).select("parameter_name", "machine_id", "lsl", "usl")


def limit_lookup(limits: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Catalog-level lookup of the limit combinations a series matches.

    Returns ``(lookup, machine_keys)``. ``lookup`` holds, per name, the distinct
    global combinations (``__lmachine`` NULL) and, per (machine, name) that has
    machine rows, the distinct union of its machine and global combinations.
    ``machine_keys`` lists the (machine, name) pairs with machine rows. A series
    looks up ``(machine if it is in machine_keys else NULL, name)``.
    """
    lim = limits.select(F.col("parameter_name").alias("__lname"), F.col("machine_id").alias("__lmachine"), *cols)
    glob = lim.filter(F.col("__lmachine").isNull()).distinct()
    mach = lim.filter(F.col("__lmachine").isNotNull())
    mkeys = mach.select("__lname", "__lmachine").distinct()
    glob_for_m = mkeys.join(glob.drop("__lmachine"), "__lname", "inner")
    merged = mach.unionByName(glob_for_m).distinct()
    lookup = glob.unionByName(merged)
    return broadcast_if_small(lookup), broadcast_if_small(mkeys.withColumn("__has_m", F.lit(True)))


def attach_matched(series: DataFrame, limits: DataFrame, cols: list[str],
                   machine_col: str = "machine_id", name_col: str = "name") -> DataFrame:
    """Left-join each series to the distinct limit combinations it matches."""
    lookup, mkeys = limit_lookup(limits, cols)
    s = series.join(
        mkeys, (series[name_col] == mkeys["__lname"]) & (series[machine_col] == mkeys["__lmachine"]), "left"
    ).drop("__lname", "__lmachine")
    s = s.withColumn("__km", F.when(F.col("__has_m"), F.col(machine_col))).drop("__has_m")
    joined = s.join(
        lookup, (s[name_col] == lookup["__lname"]) & s["__km"].eqNullSafe(lookup["__lmachine"]), "left"
    )
    return joined.drop("__lname", "__lmachine", "__km")


def attach_limit_combos(series: DataFrame, spec_limit: DataFrame, baseline: DataFrame,
                        machine_col: str = "machine_id", name_col: str = "name") -> DataFrame:
    """One row per series and each distinct (lsl, usl) times each distinct
    (lcl, ucl) matched; NULL limits when nothing matches. Only broadcast joins:
    the series side is never shuffled again."""
    out = attach_matched(series, current_specs(spec_limit), ["lsl", "usl"], machine_col, name_col)
    return attach_matched(out, baseline, ["lcl", "ucl"], machine_col, name_col)


def _envelope(limits: DataFrame, lo: str, hi: str) -> tuple[DataFrame, DataFrame]:
    """Strictest bounds per name (global) and per (machine, name): a value is
    outside some matched row exactly when it is below the greatest lower bound or
    above the least upper bound of the matched rows."""
    lim = limits.select(F.col("parameter_name").alias("__lname"), F.col("machine_id").alias("__lmachine"), lo, hi)
    glob = lim.filter(F.col("__lmachine").isNull()).groupBy("__lname").agg(
        F.max(lo).alias(f"__g_{lo}"), F.min(hi).alias(f"__g_{hi}"), F.count(F.lit(1)).alias(f"__g_n_{lo}")
    )
    mach = lim.filter(F.col("__lmachine").isNotNull()).groupBy("__lname", "__lmachine").agg(
        F.max(lo).alias(f"__m_{lo}"), F.min(hi).alias(f"__m_{hi}"), F.count(F.lit(1)).alias(f"__m_n_{lo}")
    )
    return broadcast_if_small(glob), broadcast_if_small(mach)


def attach_limit_envelope(readings: DataFrame, spec_limit: DataFrame, baseline: DataFrame,
                          machine_col: str = "machine_id", name_col: str = "name") -> DataFrame:
    """Add ``env_lsl``, ``env_usl``, ``env_lcl``, ``env_ucl``: the strictest matched
    bounds per reading, NULL where no row bounds that side, and ``env_spec_rows`` /
    ``env_base_rows``: how many limit rows matched. Each reading stays one row, and
    the big side is never shuffled (broadcast hash joins)."""
    out = readings
    for limits, lo, hi in ((current_specs(spec_limit), "lsl", "usl"), (baseline, "lcl", "ucl")):
        glob, mach = _envelope(limits, lo, hi)
        out = out.join(glob, out[name_col] == glob["__lname"], "left").drop("__lname")
        out = out.join(
            mach, (out[name_col] == mach["__lname"]) & (out[machine_col] == mach["__lmachine"]), "left"
        ).drop("__lname", "__lmachine")
        out = (
            out.withColumn(f"env_{lo}", F.greatest(f"__g_{lo}", f"__m_{lo}"))
            .withColumn(f"env_{hi}", F.least(f"__g_{hi}", f"__m_{hi}"))
            .withColumn("env_spec_rows" if lo == "lsl" else "env_base_rows",
                        F.coalesce(F.col(f"__g_n_{lo}"), F.lit(0)) + F.coalesce(F.col(f"__m_n_{lo}"), F.lit(0)))
            .drop(f"__g_{lo}", f"__m_{lo}", f"__g_{hi}", f"__m_{hi}", f"__g_n_{lo}", f"__m_n_{lo}")
        )
    return out
