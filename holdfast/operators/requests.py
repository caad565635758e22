"""Parse and validate JSON prediction requests: arrays of objects with ten customer attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    unix_millis,
    when,
    zeroifnull,
)

from holdfast.functions.times import utc_date
from holdfast.operators.cleaning import with_parsed_numbers
from holdfast.schema import ATTRIBUTE_FIELDS, ATTRIBUTES, Field

BODY_ERROR = "body"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser rounds numbers and loses the original type of values read as strings. To
# preserve both, every string and number is first rewritten as a string prefixed with a type tag:
# a tab for numbers, and a quote plus 't' for strings (the backslash escapes the opening quote).
_JSON_STRING_PATTERN = r'(")((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_PATTERN = (
    r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_TAG_REPLACEMENT = r'"\\$1t$2$3"'
_STRING_TAG, _NUMBER_TAG = '"t', "\t"
_RECORD_SCHEMA = ", ".join(
    f"`{_STRING_TAG}{field.external}` string" for field in ATTRIBUTE_FIELDS
)


def _with_array_elements(requests: DataFrame) -> DataFrame:
    """Add ``elements``, the tagged text of each item; null unless the body is a single JSON array.

    Spark ignores content after the first JSON value, so the body is wrapped in an array with a
    trailing sentinel. A body cannot forge the sentinel because it is the only untagged string.
    """
    tagged = regexp_replace(
        "body", f"{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}", _TAG_REPLACEMENT
    )
    wrapped = concat(lit("["), tagged, lit(',["end"]]'))
    document = col("document")
    is_single_array = get(document, 1) == array(lit("end"))
    parsed = requests.withColumn(
        "document", from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("elements", when(is_single_array, get(document, 0)))


def _extract_field_text(record: Column, field: Field) -> Column:
    """Return a field's untagged text; null unless it is a string or, where allowed, a number."""
    value = record[f"{_STRING_TAG}{field.external}"]
    tags = [_STRING_TAG] if field.sql_type == "string" else [_STRING_TAG, _NUMBER_TAG]
    untagged = [
        when(value.startswith(tag), substr(value, lit(len(tag) + 1))) for tag in tags
    ]
    return coalesce(*untagged)


def deduplicate_requests(request_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the log. Rows sharing an ID are identical and are combined before the shuffle."""
    return request_log.select("request_id", *keep, "body").distinct()


def parse_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per array element, with a 1-based ``item_no``, typed values and ``errors``.

    ``errors`` is a comma-separated list of invalid fields and is empty for a valid record. A
    request with no elements yields one row with ``item_no`` 0, where ``errors`` is 'body' if the
    body is not a JSON array and null if the array is empty.
    """
    id_columns = ["request_id", *keep]
    elements = _with_array_elements(requests).withColumn(
        "unreadable", col("elements").isNull()
    )
    items = elements.select(
        *id_columns, "unreadable", posexplode_outer("elements").alias("place", "item")
    )
    record = from_json(when(col("item").startswith("{"), col("item")), _RECORD_SCHEMA)
    extracted = items.withColumn("record", record).withColumns(
        {
            field.column: _extract_field_text(col("record"), field)
            for field in ATTRIBUTE_FIELDS
        }
    )
    typed = with_parsed_numbers(extracted, ATTRIBUTE_FIELDS)
    invalid_fields = [
        when(col(field.column).isNull(), field.external) for field in ATTRIBUTE_FIELDS
    ]
    errors = when(col("unreadable"), BODY_ERROR).when(
        col("place").isNotNull(), concat_ws(",", *invalid_fields)
    )
    item_no = zeroifnull(col("place") + 1)
    return typed.select(
        *id_columns, item_no.alias("item_no"), *ATTRIBUTES, errors.alias("errors")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records in which all ten attributes are valid."""
    return parsed.filter(col("errors") == "").drop("errors")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records and malformed requests, with their errors."""
    return parsed.filter(col("errors") != "")


def build_error_report(request_log: DataFrame) -> DataFrame:
    """Count failed records and requests per caller and field, and report the lowest request ID.

    Deduplication runs after parsing, so only failures are shuffled, never request bodies.
    """
    parsed = parse_requests(request_log, keep=["caller"])
    field = explode(split("errors", ",")).alias("field")
    failures = parsed.select("caller", field, "request_id", "item_no").filter(
        col("field") != ""
    )
    return (
        failures.distinct()
        .groupBy("caller", "field")
        .agg(
            count("*").alias("n_records"),
            count_distinct("request_id").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def request_traffic(requests: DataFrame) -> DataFrame:
    """Compute each request's traffic metrics, with its caller and UTC day; see ``sum_traffic``."""
    with_size = _with_array_elements(requests).withColumn(
        "size", array_size("elements")
    )
    return with_size.select(
        "request_id",
        "caller",
        utc_date(unix_millis("received_at")).alias("request_day"),
        lit(1).alias("n_requests"),
        col("size").isNull().cast("int").alias("n_unreadable"),
        zeroifnull("size").alias("n_customers"),
        zeroifnull("size").alias("max_customers"),
    )


def sum_traffic(traffic: DataFrame) -> DataFrame:
    """Aggregate per-request metrics, existing totals or both by caller and day."""
    return traffic.groupBy("caller", "request_day").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_requests", "n_unreadable", "n_customers")
        ],
        F.max("max_customers").alias("max_customers"),
    )


def build_responses(records: DataFrame) -> DataFrame:
    """Build one response per request from parsed records, of which the valid ones are scored.

    A single invalid record marks the whole request 'invalid'. The collected lists are bounded
    by the size of one request body.
    """
    prediction = when(
        col("errors") == "", struct("item_no", "prediction", "probability")
    )
    requests = records.groupBy("request_id").agg(
        F.max("item_no").alias("size"),
        (count_if(col("errors") != "") > 0).alias("rejected"),
        sort_array(collect_list(prediction)).alias("answers"),
    )
    is_rejected = col("rejected")
    has_items = col("size") > 0
    return requests.select(
        "request_id",
        when(is_rejected, "invalid")
        .when(has_items, "ok")
        .otherwise("empty")
        .alias("status"),
        when(has_items | ~is_rejected, col("size")).alias("n_customers"),
        when(has_items & ~is_rejected, col("answers.prediction")).alias("predictions"),
        when(has_items & ~is_rejected, col("answers.probability")).alias(
            "probabilities"
        ),
    )
