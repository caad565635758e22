"""Parse the lines of raw CSV extracts into typed customer rows.

Every file has its own header. Headers are joined to the data lines, so a file never has to be
processed in a single task, regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)

from holdfast.functions.delimited import CsvFormat, missing_to_null
from holdfast.functions.numbers import INTEGER_PATTERN, parse_decimal
from holdfast.operators.cleaning import with_parsed_numbers
from holdfast.operators.joins import Lookup
from holdfast.operators.summaries import summarize
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_FIELDS, KEY, Field
from holdfast.sources.workspace import stage

STATUSES = ("ok", "incomplete", "malformed")
VALUE_KINDS = ("integer", "decimal", "text", "missing")


def _parse_headers(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    names = csv_format.split(col("line_text"))
    return lines.filter(col("line_no") == 1).select(
        "file_name", col("line_text").alias("header_text"), names.alias("names")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") > 1) & (col("line_text") != ""))


def _extract_raw_fields(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Extract each customer column as a string and flag well-formed lines in ``sound``."""
    positions = [
        expr(f"int(array_position(names, '{external}') - 1) AS {name}_at")
        for name, external, _ in CUSTOMER_FIELDS
    ]
    headers = _parse_headers(lines, csv_format)
    layouts = Lookup.of(
        headers.select("file_name", size("names").alias("width"), *positions)
    )
    line = col("line_text")
    is_well_formed = csv_format.is_readable(line) & (
        size("fields") <= zeroifnull("width")
    )
    raw_values = [get("fields", f"{name}_at").alias(name) for name in CUSTOMER_COLUMNS]
    numeric_columns = [
        field.column for field in CUSTOMER_FIELDS if field.sql_type != "string"
    ]
    return (
        layouts.join(_filter_data_lines(lines), ["file_name"], "left")
        .withColumn("fields", csv_format.split(line))
        .select(*lines.columns, is_well_formed.alias("sound"), *raw_values)
        .withColumns({name: missing_to_null(col(name)) for name in CUSTOMER_COLUMNS})
        .withColumns({name: trim(name) for name in numeric_columns})
    )


def _count_non_null_values() -> Column:
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in CUSTOMER_COLUMNS))


def scan_extracts(lines: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and the twelve customer columns.

    A line is 'malformed', and all its values null, if it is unreadable, has no header, has more
    fields than its header or contains an invalid number. Otherwise it is 'incomplete' or 'ok'.
    """
    raw = _extract_raw_fields(lines, csv_format).withColumn(
        "n_texts", _count_non_null_values()
    )
    typed = with_parsed_numbers(raw, CUSTOMER_FIELDS)
    # Only invalid numbers become null during parsing, so a lower non-null count detects them.
    status = (
        when(~col("sound") | (_count_non_null_values() < col("n_texts")), "malformed")
        .when(col("n_texts") < len(CUSTOMER_COLUMNS), "incomplete")
        .otherwise("ok")
    )
    is_usable = col("status") != "malformed"
    values = [when(is_usable, col(name)).alias(name) for name in CUSTOMER_COLUMNS]
    # The generator blocks predicate pushdown on status, which would make Catalyst reparse the line.
    validated = typed.withColumn("status", explode(array(status)))
    return validated.select(*lines.columns, "status", *values)


def select_quarantined_lines(scanned: DataFrame, *statuses: str) -> DataFrame:
    """Return the location, status and raw text of scanned lines with one of ``statuses``."""
    rejected = scanned.filter(col("status").isin(*statuses))
    return rejected.select("file_name", "line_no", "status", "line_text")


def _value_kind_index(field: Column) -> Column:
    """Classify a raw field and return the index of its kind in ``VALUE_KINDS``."""
    return (
        when(trim(field).rlike(INTEGER_PATTERN), VALUE_KINDS.index("integer"))
        .when(parse_decimal(trim(field)).isNotNull(), VALUE_KINDS.index("decimal"))
        .when(missing_to_null(field).isNotNull(), VALUE_KINDS.index("text"))
        .otherwise(VALUE_KINDS.index("missing"))
    )


def infer_types(lines: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Count the values of each kind per file and column, and infer the widest type observed."""
    headers = Lookup.of(
        _parse_headers(lines, csv_format).withColumn("width", size("names"))
    )
    line = col("line_text")
    n_missing = col("width") - size("fields")
    padded = when(n_missing >= 0, concat("fields", array_repeat(lit(""), n_missing)))
    counts = (
        headers.join(_filter_data_lines(lines), ["file_name"])
        .filter((line != col("header_text")) & csv_format.is_readable(line))
        .withColumn("fields", csv_format.split(line))
        .select(
            "file_name",
            posexplode(transform(padded, _value_kind_index)).alias("place", "kind"),
        )
        .groupBy("file_name", "place")
        .agg(
            *[
                count_if(col("kind") == i).alias(name)
                for i, name in enumerate(VALUE_KINDS)
            ]
        )
    )
    candidate_types = [
        when(col(name) > 0, name) for name in ("text", "decimal", "integer")
    ]
    columns = headers.table.select(
        "file_name", posexplode("names").alias("place", "header")
    )
    return columns.join(counts, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "header",
        coalesce(*candidate_types, lit("unknown")).alias("inferred_type"),
        *[zeroifnull(name).alias(f"n_{name}") for name in VALUE_KINDS],
    )


def profile_scanned_lines(scanned: DataFrame) -> DataFrame:
    """Compute null counts, min, max and mean per customer column, excluding malformed lines.

    ``n_only_null`` counts the rows that cleaning drops solely because this column is null.
    """
    n_rows = count_if(col("status") != "malformed")

    def profile_field(field: Field) -> dict[str, Column]:
        value = col(field.column)
        numeric_value = (lit(None) if field.sql_type == "string" else value).cast(
            "double"
        )
        return {
            "column_name": lit(field.column),
            "n_rows": n_rows,
            "n_null": n_rows - count(value),
            "n_only_null": count_if(value.isNull() & col("one_gap")),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean_value": avg(numeric_value),
        }

    has_single_null = _count_non_null_values() == len(CUSTOMER_COLUMNS) - 1
    return summarize(
        scanned.withColumn("one_gap", has_single_null),
        map(profile_field, CUSTOMER_FIELDS),
    )


def audit_extracts(lines: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Report each file's line counts by status, missing columns and ids shared with other files."""
    scanned = stage(
        scan_extracts(lines, csv_format).select("file_name", "status", KEY), "audit"
    )
    status_counts = scanned.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ],
    )

    # Count shared ids as a file's distinct ids minus its exclusive ids to avoid a join on the id.
    ids = scanned.filter(col(KEY).isNotNull()).select("file_name", KEY).distinct()
    exclusive_ids = (
        ids.groupBy(KEY)
        .agg(count("*").alias("n_files"), F.min("file_name").alias("file_name"))
        .filter(col("n_files") == 1)
    )
    shared_id_counts = (
        ids.select("file_name", lit(1).alias("n"))
        .unionByName(exclusive_ids.select("file_name", lit(-1).alias("n")))
        .groupBy("file_name")
        .agg(F.sum("n").alias("n_shared_ids"))
    )

    expected = lit([field.external for field in CUSTOMER_FIELDS])
    missing_columns = array_join(
        coalesce(array_except(expected, "names"), expected), ","
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(_parse_headers(lines, csv_format), "file_name", "left")
        .join(status_counts, "file_name", "left")
        .join(shared_id_counts, "file_name", "left")
        .select(
            *status_counts.columns,
            missing_columns.alias("absent_columns"),
            "n_shared_ids",
        )
        .na.fill(0)
    )
