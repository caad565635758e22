"""Validation of the prediction request log."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.requests import build_error_report
from holdfast.plans.scoring import validate_requests
from holdfast.queries.shared_sql import parse_number_sql
from holdfast.schema import ATTRIBUTE_FIELDS, Field
from holdfast.sources.tables import read_table, repartition_small_scan, table_path
from holdfast.sources.workspace import new_unique_folder

BODY_ITEMS_SQL = """
    CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
         THEN json_extract(try_cast(body AS JSON), '$[*]') END"""


def _parse_field_sql(field: Field) -> str:
    text_expr = f"json_extract_string(item, '$.{field.external}')"
    if field.sql_type == "string":
        return (
            f"if(json_type(item, '$.{field.external}') = 'VARCHAR', {text_expr}, NULL)"
        )
    return parse_number_sql(text_expr, field.sql_type)


VALIDATED_RECORDS_SQL = f"""
    WITH bodies AS (SELECT request_id, {BODY_ITEMS_SQL} AS items
                    FROM (SELECT DISTINCT request_id, body FROM predict_requests)),
    elements AS (SELECT request_id, generate_subscripts(items, 1)::INT AS item_no,
                     unnest(items) AS item FROM bodies
                 UNION ALL SELECT request_id, 0, NULL FROM bodies WHERE items IS NULL),
    typed AS (SELECT request_id, item_no,
                  {", ".join(f"{_parse_field_sql(f)} AS {f.column}" for f in ATTRIBUTE_FIELDS)}
              FROM elements)
    SELECT *, if(item_no = 0, 'body', concat_ws(',',
        {", ".join(f"if({f.column} IS NULL, '{f.external}', NULL)" for f in ATTRIBUTE_FIELDS)}
    )) AS errors FROM typed"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request record with its typed values and the fields that failed validation."""
    requests_path = table_path(data_dir, "predict_requests")
    return validate_requests(
        spark, requests_path, new_unique_folder(spark, "validated")
    )


REQUEST_ERRORS_SQL = f"""
    SELECT caller, field, count(*) AS n_records, count(DISTINCT request_id) AS n_requests,
        min(request_id) AS first_request_id
    FROM (SELECT request_id, unnest(string_split(errors, ',')) AS field
          FROM ({VALIDATED_RECORDS_SQL}) WHERE errors <> '')
    JOIN (SELECT DISTINCT request_id, caller FROM predict_requests) USING (request_id)
    GROUP BY ALL"""


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation failures by caller and field."""
    return build_error_report(
        repartition_small_scan(read_table(spark, data_dir, "predict_requests"))
    )
