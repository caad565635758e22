"""The declared schemas of the retention tables."""

from typing import NamedTuple


class Field(NamedTuple):
    """A customer column, its name in CSV headers and JSON requests, and its SQL type."""

    column: str
    external: str
    sql_type: str


KEY = "customer_id"
LABEL = "churn"
CLASSES = (0, 1)

ATTRIBUTE_FIELDS = (
    Field("age", "Age", "int"),
    Field("gender", "Gender", "string"),
    Field("tenure", "Tenure", "int"),
    Field("usage_frequency", "UsageFrequency", "int"),
    Field("support_calls", "SupportCalls", "int"),
    Field("payment_delay", "PaymentDelay", "int"),
    Field("subscription_type", "SubscriptionType", "string"),
    Field("contract_length", "ContractLength", "string"),
    Field("total_spend", "TotalSpend", "double"),
    Field("last_interaction", "LastInteraction", "int"),
)
CUSTOMER_FIELDS = (
    Field(KEY, "CustomerID", "bigint"),
    *ATTRIBUTE_FIELDS,
    Field(LABEL, "Churn", "int"),
)

CUSTOMER_COLUMNS = tuple(field.column for field in CUSTOMER_FIELDS)
ATTRIBUTES = tuple(field.column for field in ATTRIBUTE_FIELDS)
TEXT_ATTRIBUTES = tuple(
    field.column for field in ATTRIBUTE_FIELDS if field.sql_type == "string"
)
NUMERIC_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES)
MEASURES = (LABEL, *NUMERIC_ATTRIBUTES)


def _to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.column} {field.sql_type}" for field in fields)


SCHEMAS = {
    "customer_churn": _to_ddl(CUSTOMER_FIELDS),
    "new_customers": f"row_id bigint, batch_id bigint, {_to_ddl(ATTRIBUTE_FIELDS)}",
    "extract_lines": "file_name string, line_no bigint, delivered_at timestamp, line_text string",
    "predict_requests": "request_id bigint, caller string, received_at timestamp, body string",
    "holdout_scores": "run_id string, customer_id bigint, churn int, score double",
    "tracked_runs": (
        "run_id string, experiment_id bigint, parent_run_id string, run_name string, "
        "start_time bigint, end_time bigint, status string, lifecycle_stage string"
    ),
    "logged_params": "run_id string, param_name string, param_value string",
    "logged_metrics": (
        "run_id string, metric_name string, metric_value double, step bigint, logged_time bigint"
    ),
    "experiments": (
        "experiment_id bigint, experiment_name string, lifecycle_stage string, creation_time bigint"
    ),
    "report_files": "file_name string, sql_text string",
}
