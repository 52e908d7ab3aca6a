"""Column expressions shared by the reports. All are built-in Spark expressions."""

from spcflow.functions.expressions import (
    as_of_literal,
    day_bucket,
    duration_minutes,
    hours_between,
    total_hours,
    limit_status,
    measure_number,
    percent_change,
    severity_color,
    severity_label,
)

__all__ = [
    "as_of_literal",
    "day_bucket",
    "duration_minutes",
    "hours_between",
    "total_hours",
    "limit_status",
    "measure_number",
    "percent_change",
    "severity_color",
    "severity_label",
]
