"""Jobs over the retail extracts: star-schema loads, flags and BI reports.

Loads publish to a ``WarehouseTarget``. Without one, tables go to a catalog
database whose files live under the session's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.plans import retail as R
from lectern.plans import warehouse as W
from lectern.session import job_path, release, reuse, source_tag, stored
from lectern.sources.sinks import WarehouseTarget, list_tables, publish_tables, read_back, write_report
from lectern.sources.tables import read_table
from lectern.streaming.batches import BatchTable


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "superstore_lines")


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_returns")


def default_target(spark: SparkSession, star: str, data_dir: str) -> WarehouseTarget:
    """A schema of its own for every star and source folder."""
    schema = f"{star}_{source_tag(data_dir)}"
    return WarehouseTarget(schema=schema, location=job_path(spark, "warehouse", schema))


def null_safe_full_join(spark, data_dir):
    return W.lines_with_returns(_lines(spark, data_dir), _returns(spark, data_dir))


def money_text_parse(spark, data_dir):
    return W.money_text_parse(_lines(spark, data_dir))


def late_shipments(spark, data_dir):
    return W.late_shipments(_lines(spark, data_dir))


def return_status(spark, data_dir):
    lines = _lines(spark, data_dir).select("row_id", "order_id")
    return W.with_return_status(lines, _returns(spark, data_dir)).select(
        "row_id", "order_id", "status")


def build_dimension(spark, data_dir):
    return W.product_dimension(_lines(spark, data_dir))


def build_fact(spark, data_dir):
    lines = _lines(spark, data_dir)
    return W.build_fact(lines, W.product_dimension(lines), W.customer_dimension(lines)).select(
        "row_id", "product_id", "customer_id")


def profit_by_subcategory(spark, data_dir):
    return W.profit_by_subcategory(_lines(spark, data_dir))


def returns_by_subcategory(spark, data_dir):
    return W.returns_by_subcategory(_lines(spark, data_dir), _returns(spark, data_dir))


def late_by_subcategory(spark, data_dir):
    return W.late_by_subcategory(_lines(spark, data_dir))


def sales_by_customer(spark, data_dir):
    star = W.sales_star(read_table(spark, data_dir, "sales_extract"), dims=("customer",))
    return W.sales_by(star, "customer", "customerid", "customer_name")


def sales_by_product(spark, data_dir):
    star = W.sales_star(read_table(spark, data_dir, "sales_extract"), dims=("product",))
    return W.sales_by(star, "product", "productid", "product_name")


def load_superstore(spark: SparkSession, data_dir: str,
                    target: WarehouseTarget | None = None) -> DataFrame:
    """Publish the order-line star; returns the published sales fact."""
    target = target or default_target(spark, "superstore", data_dir)
    star = W.superstore_star(_lines(spark, data_dir), _returns(spark, data_dir), reuse)
    publish_tables(spark, star, target)
    release(*star.values())
    return read_back(spark, target, "sales")


def superstore_star_load(spark, data_dir):
    return load_superstore(spark, data_dir)


REFRESHED = {
    "product": "product_id bigint, product_name string, product_category string, product_sub_category string",
    "customer": "customer_id bigint, customer_name string, province string, region string, customer_segment string",
    "sales": "row_id bigint, order_date date, sales double, product_id bigint, customer_id bigint",
}


def superstore_star_refresh(spark, data_dir):
    """Load the months of order lines that the growing star lacks; ids once given stay."""
    base = job_path(spark, "superstore_star_refresh", source_tag(data_dir))
    tables = {name: BatchTable(spark, f"{base}/{name}", schema) for name, schema in REFRESHED.items()}
    return W.refresh_star(_lines(spark, data_dir), tables)


def load_sales(spark: SparkSession, data_dir: str,
               target: WarehouseTarget | None = None) -> DataFrame:
    """Publish the flat sales star; returns the published sales fact."""
    target = target or default_target(spark, "sales", data_dir)
    star = W.sales_star(read_table(spark, data_dir, "sales_extract"), materialize=reuse)
    publish_tables(spark, star, target)
    release(*star.values())
    return read_back(spark, target, "sales")


def sales_star_load(spark, data_dir):
    return load_sales(spark, data_dir)


def warehouse_read_back(spark, data_dir):
    """Load both stars, then list each target's tables and read every table back.

    One row per published table: its schema, name, row count and columns.
    """
    targets = [default_target(spark, "superstore", data_dir), default_target(spark, "sales", data_dir)]
    load_superstore(spark, data_dir, targets[0])
    load_sales(spark, data_dir, targets[1])
    parts = []
    for target in targets:
        for name in list_tables(spark, target):
            table = read_back(spark, target, name)
            parts.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(target.schema).alias("schema"), F.lit(name).alias("table"), "n_rows",
                F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}"
                                for f in table.schema.fields)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_monthly_report(spark, data_dir):
    """Monthly figures per region with growth on the year before, written as a report."""
    path = job_path(spark, "retail_monthly_report", source_tag(data_dir))
    write_report(W.retail_monthly_report(_lines(spark, data_dir), _returns(spark, data_dir)), path)
    return spark.read.parquet(path)


def customer_address_history(spark, data_dir):
    """Each customer's addresses over time with their sales, written as a table."""
    path = job_path(spark, "customer_address_history", source_tag(data_dir))
    write_report(R.customer_address_history(_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def products_bought_together(spark, data_dir):
    """Products that share orders, and how much more often than by chance."""
    return R.products_bought_together(stored(R.basket_items(_lines(spark, data_dir)), "basket-items"))
