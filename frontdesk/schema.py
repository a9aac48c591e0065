"""Declared schemas of the stored tables and the request tables, and the value sets they allow."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The eight front-desk actions, as written in the command log and the audit trail.
ACTIONS = (
    "add_patient", "call_next", "skip", "set_avg_time",
    "no_show", "requeue", "open_session", "close_session",
)

# Token life cycle states.
TOKEN_STATUSES = ("waiting", "serving", "done", "skipped", "no_show")
LIVE_STATUSES = ("waiting", "serving")

# Average modes of a session.
AVG_MODES = ("auto", "manual")

# Text-message states.
SMS_STATUSES = ("not_required", "pending", "sent", "failed", "delivered")

# Registry defaults for new clinics and sessions.
DEFAULT_TIMEZONE = "Asia/Kolkata"
DEFAULT_AVG_CONSULT_SECS = 600
ROLLING_WINDOW = 5

DDL = {
    "commands": (
        "cmd_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, clinic_id BIGINT, session_date DATE, "
        "action STRING, name STRING, phone STRING, token_number INT, seconds INT"
    ),
    "clinics": (
        "id BIGINT, name STRING, slug STRING, phone STRING, address STRING, pin_hash STRING, "
        "timezone STRING, default_avg_consult_secs INT, is_active BOOLEAN, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "patients": "id BIGINT, name STRING, phone STRING, created_at TIMESTAMP, updated_at TIMESTAMP",
    "queue_sessions": (
        "id BIGINT, clinic_id BIGINT, session_date DATE, is_active BOOLEAN, opened_at TIMESTAMP, "
        "closed_at TIMESTAMP, total_tokens_issued INT, total_tokens_done INT, avg_consult_secs INT, "
        "avg_mode STRING, notes STRING"
    ),
    "tokens": (
        "id BIGINT, session_id BIGINT, clinic_id BIGINT, patient_id BIGINT, token_number INT, "
        "status STRING, queue_order INT, called_at TIMESTAMP, done_at TIMESTAMP, "
        "requeued_from BIGINT, created_at TIMESTAMP"
    ),
    "consult_time_log": (
        "id BIGINT, clinic_id BIGINT, session_id BIGINT, token_id BIGINT, duration_seconds INT, "
        "recorded_at TIMESTAMP"
    ),
    "sms_notifications": (
        "id BIGINT, token_id BIGINT, clinic_id BIGINT, patient_id BIGINT, phone STRING, "
        "trigger_event STRING, message_body STRING, status STRING, provider STRING, "
        "provider_msg_id STRING, provider_response STRING, scheduled_at TIMESTAMP, "
        "sent_at TIMESTAMP, delivered_at TIMESTAMP, failed_at TIMESTAMP, failure_reason STRING, "
        "retry_count SMALLINT, created_at TIMESTAMP"
    ),
    "receipts": "provider_msg_id STRING, ts TIMESTAMP, status STRING, response STRING",
    "receptionist_actions": (
        "id BIGINT, clinic_id BIGINT, session_id BIGINT, token_id BIGINT, action STRING, "
        "payload STRING, performed_at TIMESTAMP"
    ),
    "searches": (
        "search_id BIGINT, clinic_id BIGINT, search STRING, min_patients INT, max_patients INT, "
        "min_avg_time INT, max_avg_time INT"
    ),
    "signups": (
        "signup_id BIGINT, ts TIMESTAMP, name STRING, phone STRING, pin STRING, address STRING, "
        "slug STRING"
    ),
    "api_requests": "req_id BIGINT, received_at TIMESTAMP, route STRING, body STRING",
}

# Defaults the registry declares for columns a file may lack.
DEFAULTS = {
    "clinics": {
        "timezone": DEFAULT_TIMEZONE,
        "default_avg_consult_secs": DEFAULT_AVG_CONSULT_SECS,
        "is_active": True,
    },
    "queue_sessions": {
        "is_active": True,
        "total_tokens_issued": 0,
        "total_tokens_done": 0,
        "avg_consult_secs": DEFAULT_AVG_CONSULT_SECS,
        "avg_mode": "auto",
    },
    "tokens": {"status": "waiting"},
    "sms_notifications": {"status": "pending", "retry_count": 0},
}


def schema_of(table: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(DDL[table])
