"""SQL fragments shared by the query modules."""

from collections.abc import Sequence


def finite_spend_sql(table_name: str) -> str:
    """Build a subquery that replaces NaN and infinite ``total_spend`` values with null."""
    spend_expr = "CASE WHEN isfinite(total_spend) THEN total_spend END AS total_spend"
    return f"(SELECT * REPLACE ({spend_expr}) FROM {table_name})"


CUSTOMERS = finite_spend_sql("customer_churn")
NEW_CUSTOMERS = finite_spend_sql("new_customers")
IS_TEST = "md5('split:42:' || customer_id) < '333333333333334'"
TRAIN_ROWS = f"(SELECT * FROM {CUSTOMERS} WHERE churn IN (0, 1) AND NOT {IS_TEST})"

CHURN_RATE = (
    "sign(churned) * ((abs(churned)::HUGEINT * 20000 + total) // (2 * total)) / 100"
)


def unpivot_sql(
    source: str, columns: Sequence[str], sql_type: str, id_columns: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` to ``name``/``v`` rows, keeping ``id_columns``."""
    id_sql = f", {id_columns}" if id_columns else ""
    selects = [
        f"SELECT '{c}' AS name, {c}::{sql_type} AS v{id_sql} FROM {source}"
        for c in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def add_bins_sql(source: str, fit_source: str = "customer_churn") -> str:
    """Build a subquery that adds age bins and tenure bins, fitting the latter on ``fit_source``."""
    return f"""(
        SELECT s.*,
            CASE WHEN tenure >= lo AND (tenure - lo) // 12 <= (hi - lo) // 12 THEN
                concat(tenure - (tenure - lo) % 12, ' - ', tenure - (tenure - lo) % 12 + 11)
            END AS tenure_group,
            CASE WHEN age < 18 THEN NULL WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                 WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                 WHEN age < 100 THEN '65+' END AS age_group
        FROM {source} s,
            (SELECT min(tenure)::BIGINT AS lo, max(tenure)::BIGINT AS hi FROM {fit_source}))"""


def thresholds(fit_source: str) -> str:
    """Build a single-row subquery of the three segment thresholds fitted on ``fit_source``."""
    return f"""(
        SELECT quantile_cont(total_spend, 0.75) AS high_value_threshold,
            quantile_cont(payment_delay::DOUBLE, 0.5) AS payment_delay_median,
            quantile_cont(support_calls::DOUBLE, 0.5) AS support_calls_median
        FROM {fit_source})"""


def add_flags_sql(source: str, fit_source: str = CUSTOMERS) -> str:
    """Build a subquery that adds both segment flags, using thresholds fitted on ``fit_source``."""
    return f"""(
        SELECT s.*,
            if(total_spend > high_value_threshold AND payment_delay < payment_delay_median, 1, 0)
                AS high_value,
            if(support_calls > support_calls_median AND payment_delay > payment_delay_median, 1, 0)
                AS at_risk
        FROM {source} s, {thresholds(fit_source)})"""


LOG_USAGE_RATE = """
    CASE WHEN 1 + usage_frequency / (last_interaction + 1e-6) > 0
         THEN ln(1 + usage_frequency / (last_interaction + 1e-6)) END AS log_usage_rate"""


def training_ratios_sql(fit_source: str) -> str:
    """Build the three ratio columns, imputing spend per usage with the ``fit_source`` median."""
    spend_per_usage = "total_spend / nullif(usage_frequency, 0)"
    return f"""{LOG_USAGE_RATE},
        coalesce({spend_per_usage}, (SELECT median({spend_per_usage}) FROM {fit_source})) AS spend_per_usage,
        if(last_interaction = 0, 0, payment_delay / nullif(last_interaction, 0))
            AS payment_delay_ratio"""


SCORING_RATIOS = f"""{LOG_USAGE_RATE},
    if(usage_frequency > 0, total_spend / nullif(usage_frequency, 0), 0) AS spend_per_usage,
    if(last_interaction > 0, payment_delay / nullif(last_interaction, 0), 0)
        AS payment_delay_ratio"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_number_sql(text_expr: str, sql_type: str) -> str:
    """Build SQL that strictly parses ``text_expr`` as ``sql_type``, yielding null if invalid."""
    double_expr = f"try_cast({text_expr} AS DOUBLE)"
    is_valid = (
        f"isfinite({double_expr})"
        if sql_type == "double"
        else f"{double_expr} = floor({double_expr})"
    )
    return f"""CASE WHEN regexp_full_match({text_expr}, '{DECIMAL_PATTERN}') AND {is_valid}
                    THEN try_cast({text_expr} AS {sql_type}) END"""
