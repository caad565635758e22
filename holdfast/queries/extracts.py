"""Queries that parse, validate and load raw CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.delimited import MISSING_MARKERS, CsvFormat
from holdfast.operators import extracts
from holdfast.plans.ingestion import clean_and_export, merge_extracts
from holdfast.queries.shared_sql import CUSTOMERS, DECIMAL_PATTERN, parse_number_sql
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_FIELDS
from holdfast.sources.tables import read_customers, read_table, repartition_small_scan
from holdfast.sources.workspace import new_unique_folder

_COLUMNS_SQL = ", ".join(CUSTOMER_COLUMNS)
_SPLIT_LINES_CTE = r"""
    split AS (
        SELECT *,
            [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
            strlen(line_text) = length(line_text)
                AND len(string_split(line_text, '"')) % 2 = 1 AS readable
        FROM extract_lines),
    headers AS (SELECT file_name, line_text AS header_text, fields AS names
                FROM split WHERE line_no = 1),
    records AS (SELECT *, readable AND len(fields) <= coalesce(len(names), 0) AS well_formed
                FROM split LEFT JOIN headers USING (file_name)
                WHERE line_no > 1 AND line_text <> '')"""
_RAW_FIELDS_SQL = ", ".join(
    f"""list_filter([fields[list_position(names, '{field.external}')]],
                    lambda f: f NOT IN {MISSING_MARKERS})[1] AS {field.column}"""
    for field in CUSTOMER_FIELDS
)
_PARSED_NUMBERS_SQL = ", ".join(
    f"{parse_number_sql(f'trim({field.column})', field.sql_type)} AS {field.column}"
    for field in CUSTOMER_FIELDS
    if field.sql_type != "string"
)
_NULL_COUNT_SQL = " + ".join(f"({name} IS NULL)::INT" for name in CUSTOMER_COLUMNS)

SCANNED_LINES_SQL = f"""
    WITH {_SPLIT_LINES_CTE},
    texts AS (SELECT file_name, line_no, well_formed, {_RAW_FIELDS_SQL} FROM records),
    typed AS (SELECT * REPLACE ({_PARSED_NUMBERS_SQL}), {_NULL_COUNT_SQL} AS n_missing FROM texts),
    judged AS (SELECT *, CASE WHEN NOT well_formed OR {_NULL_COUNT_SQL} > n_missing THEN 'malformed'
                              WHEN n_missing > 0 THEN 'incomplete' ELSE 'ok' END AS status
               FROM typed)
    SELECT file_name, line_no, status,
        {", ".join(f"if(status = 'malformed', NULL, {c}) AS {c}" for c in CUSTOMER_COLUMNS)}
    FROM judged"""


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "extract_lines"))


def csv_scan(
    spark: SparkSession, data_dir: str, delimiter: str = ",", encoding: str = "ascii"
) -> DataFrame:
    """Parse each extract record into a typed row with a status of ok, incomplete or malformed."""
    parsed_df = extracts.scan_extracts(
        _read_extract_lines(spark, data_dir), CsvFormat(delimiter, encoding)
    )
    return parsed_df.drop("delivered_at", "line_text")


UNIONED_EXTRACTS_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM ({SCANNED_LINES_SQL}) WHERE status <> 'malformed'"
)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the well-formed rows of all extracts by column name, keeping duplicates and nulls."""
    well_formed_df = csv_scan(spark, data_dir).filter(col("status") != "malformed")
    return well_formed_df.select(*CUSTOMER_COLUMNS)


CLEAN_EXTRACTS_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM ({SCANNED_LINES_SQL}) WHERE status = 'ok'"
)


def clean_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete rows of all extracts as CSV, and read the export back."""
    return clean_and_export(
        _read_extract_lines(spark, data_dir), new_unique_folder(spark, "clean-extracts")
    )


EXTRACT_TYPES_SQL = f"""
    WITH {_SPLIT_LINES_CTE},
    header_fields AS (SELECT file_name, generate_subscripts(names, 1)::INT AS column_no,
                          unnest(names) AS header FROM headers),
    cells AS (
        SELECT h.*, fields[column_no] AS field,
            CASE WHEN line_no IS NULL THEN NULL
                 WHEN coalesce(field, '') IN {MISSING_MARKERS} THEN 'missing'
                 WHEN regexp_full_match(trim(field), '[+-]?[0-9]+') THEN 'integer'
                 WHEN regexp_full_match(trim(field), '{DECIMAL_PATTERN}')
                      AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
                 ELSE 'text' END AS kind
        FROM header_fields h
        LEFT JOIN (FROM records WHERE well_formed AND line_text <> header_text) USING (file_name))
    SELECT file_name, column_no, header,
        CASE WHEN bool_or(kind = 'text') THEN 'text' WHEN bool_or(kind = 'decimal') THEN 'decimal'
             WHEN bool_or(kind = 'integer') THEN 'integer' ELSE 'unknown' END AS inferred_type,
        {", ".join(f"count(*) FILTER (kind = '{k}') AS n_{k}" for k in extracts.VALUE_KINDS)}
    FROM cells GROUP BY file_name, column_no, header"""


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each extract to detect schema mismatches."""
    return extracts.infer_types(_read_extract_lines(spark, data_dir))


EXTRACT_PROFILE_SQL = f"WITH stacked AS ({UNIONED_EXTRACTS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
            count(*) FILTER ({name} IS NULL AND {_NULL_COUNT_SQL} = 1) AS n_only_null,
            min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
        FROM (SELECT *, {"NULL" if sql_type == "string" else name}::DOUBLE AS v FROM stacked)"""
    for name, _, sql_type in CUSTOMER_FIELDS
)


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and value ranges for each column of the unioned extracts.

    Also counts the rows that cleaning would drop solely because that column is null.
    """
    return extracts.profile_scanned_lines(csv_scan(spark, data_dir))


EXTRACT_AUDIT_SQL = f"""
    WITH {_SPLIT_LINES_CTE},
    scanned AS (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY customer_id) AS n_files
                FROM ({SCANNED_LINES_SQL}))
    SELECT file_name, count(status) AS n_lines,
        {", ".join(f"count(*) FILTER (status = '{s}') AS n_{s}" for s in extracts.STATUSES)},
        any_value(coalesce(array_to_string(
            [c FOR c IN {[field.external for field in CUSTOMER_FIELDS]}
             IF NOT coalesce(list_contains(names, c), false)], ','), '')) AS absent_columns,
        count(DISTINCT customer_id) FILTER (n_files > 1) AS n_shared_ids
    FROM (SELECT DISTINCT file_name FROM extract_lines)
    LEFT JOIN headers USING (file_name) LEFT JOIN scanned USING (file_name)
    GROUP BY file_name"""


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's line counts by status, missing columns and ID overlap with other files."""
    return extracts.audit_extracts(_read_extract_lines(spark, data_dir))


MERGED_CUSTOMERS_SQL = f"""
    WITH winners AS (
        SELECT {_COLUMNS_SQL} FROM ({SCANNED_LINES_SQL}) JOIN extract_lines USING (file_name, line_no)
        WHERE status = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1)
    SELECT *, if(customer_id IN (SELECT customer_id FROM customer_churn), 'updated', 'inserted')
        AS origin FROM winners
    UNION ALL
    SELECT *, 'kept' FROM {CUSTOMERS} ANTI JOIN winners USING (customer_id)"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently delivered valid record per ID into a copy of the customer table."""
    existing_df = read_customers(spark, data_dir)
    return merge_extracts(
        _read_extract_lines(spark, data_dir),
        new_unique_folder(spark, "customer-store"),
        existing_df,
    )
