"""Declared schemas of the raw input tables and a reader for them.

Every table is one Parquet file ``<data_dir>/<name>.parquet``. Schemas are
declared, never inferred, so a changed extract fails at the scan instead of
deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _schema(spec: str) -> str:
    return " ".join(spec.split())


# DDL strings: readers accept them directly and no session is needed to import them.
SCHEMAS: dict[str, str] = {
    "activities": _schema(
        "row_id bigint, extract string, name string, description string, "
        "hostkey string, hostkey_1 string, activity_type string, date string, "
        "start string, `end` string, size string, room string, loaded_at timestamp_ntz"),
    "programmes": _schema("abbreviation string, name string"),
    "course_teachers": _schema(
        "college_year int, course string, course_name string, teacher_nr string, "
        "teacher_lastname string"),
    "course_staff": _schema(
        "collegejaar int, cursus string, cursusnaam string, medewerker string"),
    "serial_activities": _schema(
        "sheet_row bigint, academy string, date double, start double, `end` double, "
        "class string, educ_code1 string, bisoncode string, activity string, "
        "namefull string, schoolyear string, calender_week int, place string, "
        "room string, remarks string"),
    "superstore_lines": _schema(
        "row_id bigint, order_id bigint, order_date string, order_priority string, "
        "order_quantity bigint, sales double, discount string, ship_mode string, "
        "profit string, unit_price double, shipping_cost string, customer_name string, "
        "province string, region string, customer_segment string, "
        "product_category string, product_sub_category string, product_name string, "
        "product_container string, product_base_margin string, ship_date string"),
    "order_returns": _schema("order_id bigint, status string"),
    "sales_extract": _schema(
        "order_date_day string, product_name string, product_category string, "
        "customer_name string, customer_country string, order_price_total double, "
        "product_order_price_total double"),
    "cholesterol": _schema(
        "record_id bigint, chol double, leeftijd int, bmi double, sekse string, "
        "alcohol string"),
    "births": _schema(
        "record_id bigint, child_birth string, parity bigint, etnicity string, "
        "age_cat string, urban string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
