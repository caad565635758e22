"""The three ratio features. Training and scoring handle invalid denominators differently."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, log1p, try_divide, when

from holdfast.functions.numbers import finite_or_null

RATIOS = ("log_usage_rate", "spend_per_usage", "payment_delay_ratio")

# Added to the days since the last interaction to avoid dividing by zero for same-day interactions.
INTERACTION_OFFSET = 1e-6


def log_usage_rate() -> Column:
    """Return ``ln(1 + usage / days since last interaction)``, or null where it is undefined."""
    return log1p(
        try_divide("usage_frequency", col("last_interaction") + INTERACTION_OFFSET)
    )


def spend_per_usage() -> Column:
    """Return spend per use, or null if spend is not finite or usage is zero."""
    return try_divide(finite_or_null(col("total_spend")), "usage_frequency")


def _delay_per_idle_day() -> Column:
    return try_divide("payment_delay", "last_interaction")


def training_ratios(spend_fill: float | None) -> dict[str, Column]:
    """Build the training ratio features, imputing undefined spend per use with ``spend_fill``."""
    interacted_today = col("last_interaction") == 0
    return {
        "log_usage_rate": log_usage_rate(),
        "spend_per_usage": coalesce(spend_per_usage(), lit(spend_fill)),
        "payment_delay_ratio": when(interacted_today, 0.0).otherwise(
            _delay_per_idle_day()
        ),
    }


def scoring_ratios() -> dict[str, Column]:
    """Build the scoring ratio features. Spend and delay ratios are 0 unless the divisor is > 0."""
    has_usage = col("usage_frequency") > 0
    has_idle_days = col("last_interaction") > 0
    return {
        "log_usage_rate": log_usage_rate(),
        "spend_per_usage": when(has_usage, spend_per_usage()).otherwise(0.0),
        "payment_delay_ratio": when(has_idle_days, _delay_per_idle_day()).otherwise(
            0.0
        ),
    }
