"""Declared schemas of every entity. Scans never infer types.

DEC is DECIMAL(18,6), the type of every measured value and limit. Timestamps are
UTC instants (``TimestampType`` in a UTC session).
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
TS = T.TimestampType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MACHINE = _schema(("machine_id", LONG), ("site_id", LONG), ("name", STR), ("machine_type", STR))
MACHINE_SIGNAL = _schema(
    ("signal_id", LONG), ("machine_id", LONG), ("ts", TS), ("name", STR), ("value_num", DEC), ("unit", STR)
)
SPEC_LIMIT = _schema(("parameter_name", STR), ("machine_id", LONG), ("lsl", DEC), ("usl", DEC), ("effective_to", TS))
BASELINE = _schema(("parameter_name", STR), ("machine_id", LONG), ("lcl", DEC), ("ucl", DEC))
PRODUCTION_LOT = _schema(
    ("lot_id", LONG), ("site_id", LONG), ("product_id", LONG), ("lot_code", STR),
    ("started_at", TS), ("ended_at", TS), ("status", STR),
)
MAINTENANCE_EVENT = _schema(
    ("pm_id", LONG), ("machine_id", LONG), ("event_type", STR), ("started_at", TS), ("ended_at", TS),
    ("delta_scheduled_days", INT), ("performed_by", STR), ("notes", STR),
)
QC_INSPECTION = _schema(
    ("qc_id", LONG), ("lot_id", LONG), ("checkpoint_id", LONG), ("machine_id", LONG),
    ("inspected_at", TS), ("inspector", STR), ("overall_result", STR),
)
QC_TEST_RESULT = _schema(
    ("qc_test_id", LONG), ("qc_id", LONG), ("test_type_id", LONG), ("parameter_name", STR),
    ("value_num", DEC), ("unit", STR), ("evidence_json", STR),
)
RULE_DEFINITION = _schema(("rule_def_id", LONG), ("code", STR), ("name", STR), ("description", STR))
RULE_INSTANCE = _schema(
    ("rule_instance_id", LONG), ("rule_def_id", LONG), ("scope", STR), ("parameter_name", STR),
    ("is_enabled", BOOL), ("severity", INT), ("config_json", STR),
)
ALERT_DOC = _schema(("id", STR), ("name", STR), ("severity", STR), ("active", BOOL), ("created_at", TS))
NOTIFICATION = _schema(
    ("id", STR), ("user_id", STR), ("title", STR), ("message", STR), ("type", STR), ("read", BOOL), ("created_at", TS)
)
RECOMMENDATION = _schema(
    ("id", STR), ("title", STR), ("impact", STR), ("related_parameters", T.ArrayType(STR)),
    ("sort_order", INT), ("active", BOOL), ("created_at", TS),
)
QUALITY_PARAMETER = _schema(
    ("id", STR), ("source", STR), ("name", STR), ("category", STR), ("unit", STR), ("lsl", DEC), ("usl", DEC), ("lcl", DEC),
    ("ucl", DEC), ("target", DEC), ("status", STR), ("last_updated", TS), ("active", BOOL),
)
SUBSCRIBER = _schema(("user_id", STR), ("org_id", STR))

# Load and change inputs.
PM_RECORD = _schema(
    ("seq", LONG), ("machine", STR), ("ts", TS), ("event_type", STR), ("delta_scheduled_days", INT),
    ("temperature_c", DEC), ("flow_speed", DEC),
)
CD_READING = _schema(
    ("seq", LONG), ("inspected_at", TS), ("lot_code", STR), ("tool", STR), ("inspector", STR),
    ("measure_number", INT), ("value_nm", DEC),
)
RULE_TEMPLATE = _schema(
    ("code", STR), ("scope", STR), ("parameters", T.ArrayType(STR)), ("severity", INT), ("config_json", STR)
)
ALERT_ACTION = _schema(("seq", LONG), ("id", STR), ("action", STR))
READ_RECEIPT = _schema(("user_id", STR), ("id", STR))
ALERT_CHANGE = _schema(
    ("seq", LONG), ("ts", TS), ("operation", STR), ("id", STR),
    ("document", T.StructType([
        T.StructField("name", STR), T.StructField("severity", STR), T.StructField("active", BOOL)
    ])),
)
LIVE_EVENT = _schema(
    ("event_id", LONG), ("created_at", TS), ("kind", STR), ("user_id", STR), ("org_id", STR), ("audience", STR),
    ("type", STR), ("payload", STR), ("operation", STR), ("recommendation_id", STR),
)
IMPORT_RECORD = _schema(
    ("record_id", LONG), ("kind", STR), ("site_id", LONG), ("product_id", LONG), ("lot_code", STR), ("recorded_at", TS),
    ("ended_at", TS), ("status", STR), ("machine_name", STR), ("event_type", STR), ("delta_scheduled_days", INT),
    ("temperature_c", DEC), ("flow_speed", DEC), ("operator", STR), ("measure_number", INT), ("cd_width_nm", DEC),
)
NOTIFICATION_CHANGE = _schema(
    ("seq", LONG), ("ts", TS), ("id", STR), ("user_id", STR), ("read_before", BOOL), ("read_after", BOOL)
)

TABLES: dict[str, T.StructType] = {
    "machine": MACHINE,
    "machine_signal": MACHINE_SIGNAL,
    "spec_limit": SPEC_LIMIT,
    "baseline": BASELINE,
    "production_lot": PRODUCTION_LOT,
    "maintenance_event": MAINTENANCE_EVENT,
    "qc_inspection": QC_INSPECTION,
    "qc_test_result": QC_TEST_RESULT,
    "rule_definition": RULE_DEFINITION,
    "rule_instance": RULE_INSTANCE,
    "alert_doc": ALERT_DOC,
    "notification": NOTIFICATION,
    "recommendation": RECOMMENDATION,
    "quality_parameter": QUALITY_PARAMETER,
    "subscriber": SUBSCRIBER,
    "live_event": LIVE_EVENT,
    "import_record": IMPORT_RECORD,
}
