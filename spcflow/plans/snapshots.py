"""Apply a batch of changes and persist the results as new snapshots.

Each function writes to fresh folders under ``out_dir`` (never over an input) and
returns the main result read back from storage, so lineage is cut at the write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow import schemas
from spcflow.plans import alerts, notifications, rules
from spcflow.sources import write_snapshot
from spcflow.sources.documents import scan_notifications
from spcflow.sources.delimited import scan_delimited


def _read(df: DataFrame, path: str, schema=None) -> DataFrame:
    r = df.sparkSession.read
    return (r.schema(schema) if schema is not None else r).parquet(path)


def delete_rules_to(definitions: DataFrame, instances: DataFrame, instance_ids: DataFrame,
                    definition_ids: DataFrame, out_dir: str) -> DataFrame:
    """Write remaining definitions and instances; return the instances."""
    inst, defs = rules.delete_rules(definitions, instances, instance_ids, definition_ids)
    write_snapshot(defs, os.path.join(out_dir, "rule_definition"))
    write_snapshot(inst, os.path.join(out_dir, "rule_instance"))
    return _read(instances, os.path.join(out_dir, "rule_instance"), schemas.RULE_INSTANCE)


def import_rules_to(definitions: DataFrame, instances: DataFrame, batch: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected rows, definitions and instances; return the instances. Definitions
    take their new ids from the order of their codes, so both tables agree on them."""
    new_defs, new, rejects = rules.import_rules(definitions, instances, batch)
    write_snapshot(rejects, os.path.join(out_dir, "rejects"))
    write_snapshot(new_defs, os.path.join(out_dir, "rule_definition"))
    write_snapshot(new, os.path.join(out_dir, "rule_instance"))
    return _read(instances, os.path.join(out_dir, "rule_instance"), schemas.RULE_INSTANCE)


def alert_actions_to(alert_docs: DataFrame, actions: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected actions and the new alert snapshot; return the snapshot."""
    new, rejects = alerts.apply_alert_actions(alert_docs, actions)
    write_snapshot(rejects, os.path.join(out_dir, "rejected_actions"))
    write_snapshot(new, os.path.join(out_dir, "alert_doc"))
    return _read(alert_docs, os.path.join(out_dir, "alert_doc"), schemas.ALERT_DOC)


def bulk_acknowledge_to(alert_docs: DataFrame, ids: DataFrame, out_dir: str) -> DataFrame:
    """Write the updated alert snapshot; return the one-row count."""
    count, new = alerts.bulk_acknowledge(alert_docs, ids)
    write_snapshot(new, os.path.join(out_dir, "alert_doc"))
    return count


def mark_read_to(notifications_df: DataFrame, receipts: DataFrame, out_dir: str) -> DataFrame:
    """Write the updated notification snapshot; return its id, owner, flag and time."""
    new = notifications.mark_notifications_read(notifications_df, receipts)
    write_snapshot(new, os.path.join(out_dir, "notification"))
    return _read(notifications_df, os.path.join(out_dir, "notification"), schemas.NOTIFICATION).select(
        "id", "user_id", "read", "created_at")


def notification_scan_to(spark, export_path: str, out_dir: str) -> DataFrame:
    """Typed scan of a notification export; invalid documents go to rejects."""
    docs = scan_notifications(spark, export_path)
    write_snapshot(docs.filter(~F.col("valid")), os.path.join(out_dir, "rejects"))
    return docs.filter(F.col("raw").isNull()).select("id", "user_id", "title", "message", "type", "read", "created_at", "valid")


def signal_text_scan_to(spark, text_path: str, out_dir: str, timestamp_format: str) -> DataFrame:
    """Typed scan of a delimited signal export; unparsable lines go to rejects."""
    rows, rejects = scan_delimited(spark, text_path, schemas.MACHINE_SIGNAL,
                                   ["signal_id", "machine_id", "ts", "name"], timestamp_format=timestamp_format)
    write_snapshot(rejects, os.path.join(out_dir, "rejects"))
    return rows


def cd_readings_load_to(inspections: DataFrame, results: DataFrame, lots: DataFrame, machines: DataFrame,
                        readings: DataFrame, out_dir: str) -> DataFrame:
    """Load CD readings: write the new results first, then the new inspections,
    then the rejects. A run that stops after the results leaves sessions that a
    retry still treats as new (sessions are the guard), and their results carry
    ids derived from the batch, so the retry rewrites the same rows into a fresh
    folder. Returns the new results as written."""
    from spcflow.plans.loads import import_cd_readings

    new_i, new_r, rejects = import_cd_readings(inspections, results, lots, machines, readings)
    write_snapshot(new_r, os.path.join(out_dir, "qc_test_result"))
    write_snapshot(new_i, os.path.join(out_dir, "qc_inspection"))
    write_snapshot(rejects, os.path.join(out_dir, "rejects"))
    return _read(results, os.path.join(out_dir, "qc_test_result"), schemas.QC_TEST_RESULT)
