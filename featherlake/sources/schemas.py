"""Declared schemas of the feature-store tables.

Reading with a declared schema skips footer inference and fails loudly on drift instead of
silently widening types. Times are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "float": T.FloatType(), "date": T.DateType(),
          "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
          "array<string>": T.ArrayType(T.StringType())}


def _schema(spec: str) -> T.StructType:
    """StructType from 'name type, name type, ...' (types from the short list above)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Daily raw churn extract, columns named as delivered.
CHURN_EXTRACTS = _schema(
    "customerID string, gender string, SeniorCitizen int, Partner string, Dependents string, "
    "tenure int, PhoneService string, MultipleLines string, InternetService string, "
    "Contract string, PaperlessBilling string, PaymentMethod string, MonthlyCharges double, "
    "TotalCharges string, Churn string, extract_date date, loaded_at timestamp_ntz"
)

# Input of the definition-file features.
PROFILE_EXTRACTS = _schema(
    "account_id string, age string, income double, plan_type string, updated_at timestamp_ntz"
)

# Columns of the long offline history besides the per-feature value columns.
HISTORY_META = ("entity_id", "feature_name", "timestamp", "date", "seq")

# The offline store: one row per written value; the value sits in the column named by
# feature_name and the other value columns are NULL.
FEATURE_HISTORY = _schema(
    "entity_id string, feature_name string, tenure_months int, customer_gender string, "
    "has_fiber_optic int, uses_phone_service int, monthly_charges double, total_charges float, "
    "is_churned int, numeric_age int, income_k float, is_premium int, "
    "timestamp timestamp_ntz, date date, seq bigint"
)

# Training-set requests for a history written event by event.
BURST_REQUESTS = _schema("request_id bigint, entity_id string, as_of timestamp_ntz")

ONLINE_VALUES = _schema(
    "entity_id string, feature_name string, value string, synced_at timestamp_ntz"
)

KV_PAIRS = _schema("key string, value string")

FEATURE_REQUESTS = _schema(
    "request_id bigint, entity_id string, feature_names array<string>, source string, "
    "as_of timestamp_ntz"
)

RETRIEVAL_LOG = _schema(
    "source string, entity_id string, feature_name string, retrieved_at timestamp_ntz, "
    "freshness_seconds double"
)

MATERIALIZATION_LOG = _schema(
    "feature_name string, run_id string, status string, materialized_at timestamp_ntz, "
    "duration_seconds double, error_message string"
)

REGISTRATION_REQUESTS = _schema(
    "request_id bigint, name string, group_name string, data_type string, description string, "
    "transformation string, source_table string, version int, ttl_days int, owner string, "
    "requested_at timestamp_ntz"
)

FEATURE_GROUPS = _schema(
    "id bigint, name string, description string, owner string, created_at timestamp_ntz"
)

FEATURE_CATALOG = _schema(
    "id bigint, name string, feature_group_id bigint, data_type string, description string, "
    "transformation string, source_table string, version int, ttl_days int, "
    "created_at timestamp_ntz, last_updated timestamp_ntz"
)

FEATURE_LINEAGE = _schema(
    "feature_id bigint, feature_name string, upstream_table string, upstream_column string"
)

TABLES = {
    "churn_extracts": CHURN_EXTRACTS,
    "profile_extracts": PROFILE_EXTRACTS,
    "feature_history": FEATURE_HISTORY,
    "burst_history": FEATURE_HISTORY,
    "burst_requests": BURST_REQUESTS,
    "online_values": ONLINE_VALUES,
    "kv_pairs": KV_PAIRS,
    "feature_requests": FEATURE_REQUESTS,
    "retrieval_log": RETRIEVAL_LOG,
    "materialization_log": MATERIALIZATION_LOG,
    "registration_requests": REGISTRATION_REQUESTS,
    "feature_groups": FEATURE_GROUPS,
    "feature_catalog": FEATURE_CATALOG,
}


def history_schema(catalog_rows: list) -> T.StructType:
    """The offline history with a value column for every catalog feature, by declared type."""
    kinds = {"int": T.IntegerType(), "boolean": T.IntegerType(), "float": T.DoubleType()}
    known = set(FEATURE_HISTORY.names)
    more = [T.StructField(r["name"], kinds.get(r["data_type"], T.StringType()))
            for r in catalog_rows if r["name"] not in known]
    return T.StructType([*FEATURE_HISTORY.fields, *more])
