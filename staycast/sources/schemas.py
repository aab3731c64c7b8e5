"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with the named fields, deduplicated and in the given order."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


# Columns shared by all sources of employee-year records.
_PANEL_TYPES = {
    "employee_id": _LONG,
    "yr": _LONG,
    "site_code": _STRING,
    "department": _STRING,
    "perf_score": _DOUBLE,
    "leave_days": _LONG,
    "scheduled_days": _LONG,
    "resigned": _INT,
}
PANEL_SCHEMA = _build_schema(**_PANEL_TYPES)

TABLE_SCHEMAS = {
    "staff_years": _build_schema(
        seq=_LONG,
        **_PANEL_TYPES,
        manager_id=_LONG,
        job_family=_STRING,
        job_grade=_INT,
        tenure_years=_INT,
        monthly_pay=_LONG,
        overtime_hours=_DOUBLE,
        training_hours=_INT,
        commute_km=_DOUBLE,
        remark=_STRING,
        loaded_at=_TIMESTAMP_NTZ,
    ),
    "staff_extracts": _build_schema(
        seq=_LONG,
        **dict.fromkeys(_PANEL_TYPES, _STRING),
        remark=_STRING,
        received_at=_TIMESTAMP_NTZ,
    ),
    "export_lines": _build_schema(line_id=_LONG, file_name=_STRING, line_text=_STRING),
    "panel_changes": _build_schema(
        change_id=_LONG,
        op=_STRING,
        **_PANEL_TYPES,
        changed_at=_TIMESTAMP_NTZ,
        received_at=_TIMESTAMP_NTZ,
    ),
    "timesheets": _build_schema(
        sheet_id=_LONG,
        employee_id=_LONG,
        department=_STRING,
        month_start=_DATE,
        leave_days=_INT,
        scheduled_days=_INT,
        received_at=_TIMESTAMP_NTZ,
    ),
    "outside_scores": _build_schema(
        score_id=_LONG,
        scorer=_STRING,
        employee_id=_LONG,
        yr=_LONG,
        site_code=_STRING,
        department=_STRING,
        score=_DOUBLE,
        resigned=_INT,
        scored_at=_TIMESTAMP_NTZ,
        received_at=_TIMESTAMP_NTZ,
    ),
    "exit_notices": _build_schema(
        notice_id=_LONG,
        employee_id=_LONG,
        site_code=_STRING,
        department=_STRING,
        exit_type=_STRING,
        exit_date=_DATE,
        remark=_STRING,
        noticed_at=_TIMESTAMP_NTZ,
        received_at=_TIMESTAMP_NTZ,
    ),
    "retention_actions": _build_schema(
        action_id=_LONG,
        employee_id=_LONG,
        action_type=_STRING,
        action_cost=_LONG,
        remark=_STRING,
        acted_at=_TIMESTAMP_NTZ,
    ),
    "retention_trial": _build_schema(
        draw_id=_LONG, employee_id=_LONG, yr=_LONG, arm=_STRING, drawn_at=_TIMESTAMP_NTZ
    ),
    "employees": _build_schema(
        employee_id=_LONG,
        hire_date=_DATE,
        birth_year=_INT,
        sex=_STRING,
        education=_STRING,
        hire_channel=_STRING,
    ),
    "sites": _build_schema(site_code=_STRING, site_name=_STRING, area=_STRING),
    "departments": _build_schema(
        department=_STRING, parent_department=_STRING, business_line=_STRING
    ),
}
