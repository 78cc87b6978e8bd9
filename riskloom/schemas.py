"""Column names and types of the tables that the library reads and writes."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

ROW_ID = "row_id"
LABEL = "class"
FEATURES = "features"

PURCHASE_VALUE_TYPES = {
    "user_id": "bigint",
    "signup_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
    "purchase_value": "double",
    "device_id": "string",
    "source": "string",
    "browser": "string",
    "sex": "string",
    "age": "double",
    "ip_address": "double",
    LABEL: "int",
}
PURCHASES_SCHEMA = {ROW_ID: "bigint", **PURCHASE_VALUE_TYPES}
PURCHASE_FEED_SCHEMA = {
    ROW_ID: "bigint",
    **dict.fromkeys(PURCHASE_VALUE_TYPES, "string"),
}

LOCATION_TYPES = {"ip_int": "bigint", "country": "string"}
TIME_FEATURE_TYPES = {
    "hour_of_day": "int",
    "day_of_week": "int",
    "time_since_signup": "double",
}
VELOCITY_FEATURE_TYPES = {
    "user_tx_count": "bigint",
    "device_tx_count": "bigint",
    "user_tx_velocity": "double",
}
FEATURE_TABLE_SCHEMA = {
    **PURCHASES_SCHEMA,
    **LOCATION_TYPES,
    **TIME_FEATURE_TYPES,
    **VELOCITY_FEATURE_TYPES,
}

PURCHASE_NUMERIC = (
    "purchase_value",
    "age",
    *TIME_FEATURE_TYPES,
    *VELOCITY_FEATURE_TYPES,
)
PURCHASE_CATEGORICAL = ("source", "browser", "sex", "country")
PURCHASE_MODEL_SCHEMA = {
    name: FEATURE_TABLE_SCHEMA[name]
    for name in (
        ROW_ID,
        "purchase_time",
        *PURCHASE_NUMERIC,
        *PURCHASE_CATEGORICAL,
        LABEL,
    )
}

CARD_COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
CARD_NUMERIC = ("time_s", *CARD_COMPONENTS, "amount")
CARD_VALUE_TYPES = {**dict.fromkeys(CARD_NUMERIC, "double"), LABEL: "int"}
CARD_PAYMENTS_SCHEMA = {ROW_ID: "bigint", **CARD_VALUE_TYPES}

# Model inputs per dataset, as (numeric columns, categorical columns).
MODEL_INPUT_COLUMNS = {
    "purchase": (PURCHASE_NUMERIC, PURCHASE_CATEGORICAL),
    "card": (CARD_NUMERIC, ()),
}

LOWER_BOUND = "lower_bound_ip_address"
UPPER_BOUND = "upper_bound_ip_address"
IP_RANGES_SCHEMA = {LOWER_BOUND: "double", UPPER_BOUND: "double", "country": "string"}

CSV_LINES_SCHEMA = {
    "line_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "line": "string",
}

SCORE_LOG_SCHEMA = {
    "score_id": "bigint",
    "model_name": "string",
    ROW_ID: "bigint",
    "fold": "int",
    "label": "int",
    "prediction": "int",
    "score": "double",
}

ENCODER_SCHEMA = {
    "input_id": "bigint",
    "feature": "string",
    "kind": "string",
    "input_column": "string",
    "category": "string",
    "center": "double",
    "spread": "double",
}

TREE_SCHEMA = {
    "tree_no": "int",
    "node_no": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "leaf_value": "double",
    "cover": "double",
    "gain": "double",
}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "card_payments": CARD_PAYMENTS_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "model_inputs": {**ENCODER_SCHEMA, "model_name": "string"},
    "model_nodes": {**TREE_SCHEMA, "model_name": "string"},
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert column names and types to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
