"""Idempotent upserts of incoming changes into stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from holdfast.operators.cleaning import union_tables
from holdfast.operators.joins import Lookup
from holdfast.schema import CUSTOMER_COLUMNS, KEY, SCHEMAS
from holdfast.sources.workspace import stage

# Lineage columns of a loaded row, compared in this order to determine the latest delivery.
DELIVERY_COLUMNS = ("delivered_at", "file_name", "line_no")
STORED_CUSTOMER_SCHEMA = (
    f"{SCHEMAS['customer_churn']}, origin string, "
    "delivered_at timestamp, file_name string, line_no bigint"
)


def upsert(tables: Sequence[DataFrame], key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, from the last table that contains it. Each table is read once.

    Keys must be unique within each table and may contain nulls.
    """
    columns = tables[0].columns
    combined = union_tables(
        table.withColumn("_layer", lit(priority))
        for priority, table in enumerate(tables)
    )
    values = struct(*[name for name in columns if name not in key_columns])
    merged = combined.groupBy(*key_columns).agg(
        max_by(values, "_layer").alias("_values")
    )
    return merged.select(*key_columns, "_values.*").select(*columns)


def merge_customers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all stored rows of each incoming customer with that customer's latest delivery.

    Stored and incoming rows are compared by their delivery metadata, so a late-arriving file
    cannot overwrite newer data. ``origin`` records the merge action for each row: 'kept',
    'updated' or 'inserted'.
    """
    version = struct(*DELIVERY_COLUMNS, *CUSTOMER_COLUMNS)
    latest_incoming = stage(
        incoming.groupBy(KEY).agg(F.max(version).alias("version")), "deliveries"
    )
    incoming_keys = Lookup.of(latest_incoming.select(KEY))
    matched = incoming_keys.join(stored, [KEY], "left_semi").select(
        KEY,
        when(col("delivered_at").isNotNull(), version).alias("version"),
        lit(True).alias("known"),
    )
    upserted = (
        matched.unionByName(latest_incoming.withColumn("known", lit(False)))
        .groupBy(KEY)
        .agg(F.max("version").alias("version"), bool_or("known").alias("known"))
        .select(
            "version.*",
            when(col("known"), "updated").otherwise("inserted").alias("origin"),
        )
    )
    unchanged = incoming_keys.join(stored, [KEY], "left_anti").withColumn(
        "origin", lit("kept")
    )
    return unchanged.unionByName(upserted)
