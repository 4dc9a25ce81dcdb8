"""Declared schemas of the claims data model.

The claims table has 46 input columns, 8 AI scoring columns and 6 adjuster
review columns.  Scoring batches, adjuster decisions, landed upload lines and
recorded model replies each have their own declared schema, so that every read
is typed up front and never relies on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_DBL = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_DOCS = T.ArrayType(T.StringType())

# The 46 input columns of a claim, in table order, with their Spark types.
CLAIM_INPUT_FIELDS: list[tuple[str, T.DataType]] = [
    ("claim_id", _STR),
    ("claimant_name", _STR),
    ("months_as_customer", _INT),
    ("age", _INT),
    ("policy_number", _STR),
    ("policy_bind_date", _DATE),
    ("policy_state", _STR),
    ("policy_csl", _STR),
    ("policy_deductable", _INT),
    ("policy_annual_premium", _DBL),
    ("umbrella_limit", _INT),
    ("insured_zip", _STR),
    ("insured_sex", _STR),
    ("insured_education_level", _STR),
    ("insured_occupation", _STR),
    ("insured_hobbies", _STR),
    ("insured_relationship", _STR),
    ("capital_gains", _INT),
    ("capital_loss", _INT),
    ("incident_date", _DATE),
    ("incident_type", _STR),
    ("collision_type", _STR),
    ("incident_severity", _STR),
    ("authorities_contacted", _STR),
    ("incident_state", _STR),
    ("incident_city", _STR),
    ("incident_location", _STR),
    ("incident_hour_of_the_day", _INT),
    ("number_of_vehicles_involved", _INT),
    ("property_damage", _STR),
    ("bodily_injuries", _INT),
    ("witnesses", _INT),
    ("police_report_available", _STR),
    ("total_claim_amount_usd", _DBL),
    ("injury_claim_usd", _DBL),
    ("property_claim_usd", _DBL),
    ("vehicle_claim_usd", _DBL),
    ("auto_make", _STR),
    ("auto_model", _STR),
    ("auto_year", _INT),
    ("fraud_reported", _STR),
    ("processing_status", _STR),
    ("submitted_docs", _DOCS),
    ("num_docs_submitted", _INT),
    ("claim_narrative", _STR),
    ("police_report_text", _STR),
]

# The scoring columns, in table order.  The decision path is kept as JSON text.
AI_FIELDS: list[tuple[str, T.DataType]] = [
    ("ai_initial_notes", _STR),
    ("ai_triage_category", _STR),
    ("ai_fraud_score", _DBL),
    ("ai_recommended_action", _STR),
    ("ai_decision_path", _STR),
    ("ai_model_used", _STR),
    ("ai_prompt_version", _STR),
    ("ai_processed_at", _TS),
]

# The adjuster review columns, in table order.
ADJUSTER_FIELDS: list[tuple[str, T.DataType]] = [
    ("adjuster_id", _STR),
    ("adjuster_final_decision", _STR),
    ("adjuster_remarks", _STR),
    ("adjuster_overrode_ai", _STR),
    ("adjuster_override_reason", _STR),
    ("adjuster_reviewed_at", _TS),
]

CLAIM_INPUT_COLUMNS = [n for n, _ in CLAIM_INPUT_FIELDS]
AI_COLUMNS = [n for n, _ in AI_FIELDS]
ADJUSTER_COLUMNS = [n for n, _ in ADJUSTER_FIELDS]
SCORED_CLAIM_COLUMNS = CLAIM_INPUT_COLUMNS + AI_COLUMNS
FULL_CLAIM_COLUMNS = SCORED_CLAIM_COLUMNS + ADJUSTER_COLUMNS


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIMS_SCHEMA = _struct(CLAIM_INPUT_FIELDS)
SCORED_CLAIMS_SCHEMA = _struct(CLAIM_INPUT_FIELDS + AI_FIELDS)
FULL_CLAIMS_SCHEMA = _struct(CLAIM_INPUT_FIELDS + AI_FIELDS + ADJUSTER_FIELDS)

# Maximum length in characters of each string column of a claim, as declared by
# the claims table: 5, 10, 20, 30, 100, 200 and 2000 for the columns named here,
# 50 for every other string column.
STRING_LIMITS: dict[str, int] = {
    "policy_state": 5,
    "incident_state": 5,
    "property_damage": 5,
    "police_report_available": 5,
    "fraud_reported": 5,
    "insured_zip": 10,
    "insured_sex": 10,
    "policy_number": 20,
    "policy_csl": 20,
    "claim_id": 30,
    "processing_status": 30,
    "claimant_name": 100,
    "insured_occupation": 100,
    "insured_hobbies": 100,
    "incident_city": 100,
    "incident_location": 200,
    "claim_narrative": 2000,
    "police_report_text": 2000,
}
DEFAULT_STRING_LIMIT = 50


def string_limit(column: str) -> int:
    return STRING_LIMITS.get(column, DEFAULT_STRING_LIMIT)


# Landed upload lines: file metadata, then every claim column as raw text.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_file", _STR, False),
        T.StructField("line_number", _INT, False),
        T.StructField("landed_at", _TS, False),
    ]
    + [T.StructField(n, _STR, True) for n in CLAIM_INPUT_COLUMNS]
)

# Recorded language-model replies, one row per scoring attempt.
MODEL_REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), False),
        T.StructField("claim_id", _STR, False),
        T.StructField("model", _STR, False),
        T.StructField("prompt_version", _STR, False),
        T.StructField("requested_at", _TS, False),
        T.StructField("reply", _STR, True),
    ]
)

# Committed scoring batches, one row per claim per batch.
SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("claim_id", _STR, False),
        T.StructField("ai_fraud_score", _DBL, False),
        T.StructField("ai_triage_category", _STR, False),
        T.StructField("ai_initial_notes", _STR, True),
        T.StructField("ai_recommended_action", _STR, True),
        T.StructField("ai_decision_path", _STR, True),
        T.StructField("ai_model_used", _STR, False),
        T.StructField("ai_prompt_version", _STR, True),
        T.StructField("ai_processed_at", _TS, False),
        T.StructField("processing_status", _STR, False),
    ]
)

# Adjusters' decision form submissions.
DECISIONS_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType(), False),
        T.StructField("claim_id", _STR, True),
        T.StructField("adjuster_id", _STR, True),
        T.StructField("decision", _STR, True),
        T.StructField("remarks", _STR, True),
        T.StructField("override_requested", T.BooleanType(), True),
        T.StructField("override_reason", _STR, True),
        T.StructField("submitted_at", _TS, False),
    ]
)

# Who is behind a claim: one row per claim id, with a person's stable identifier.
CLAIMANT_LINKS_SCHEMA = T.StructType(
    [T.StructField("claim_id", _STR, True), T.StructField("claimant_id", T.LongType(), True)]
)

# Metering of model calls, one row per attempt.
REPLY_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("prompt_tokens", T.IntegerType(), True),
        T.StructField("reply_tokens", T.IntegerType(), True),
        T.StructField("latency_ms", T.LongType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "claims": CLAIMS_SCHEMA,
    "claim_uploads": UPLOAD_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "adjuster_decisions": DECISIONS_SCHEMA,
    "claimant_links": CLAIMANT_LINKS_SCHEMA,
    "reply_usage": REPLY_USAGE_SCHEMA,
}
