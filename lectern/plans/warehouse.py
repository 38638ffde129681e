"""Retail star schemas: dimensions with dense ids, facts, flags and reports.

Two flat extracts are modelled. The order-line extract becomes
``product``, ``customer``, ``return_status`` and ``sales``; the simpler sales
extract becomes ``product``, ``customer`` and ``sales``. Money is summed as
decimals so totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import text as X
from lectern.operators.kpi import pct
from lectern.operators.numbering import dense_dimension, dense_number
from lectern.operators.relational import null_safe_full_join
from lectern.streaming.batches import BatchTable

PRODUCT_ATTRS = ["product_name", "product_category", "product_sub_category"]
CUSTOMER_ATTRS = ["customer_name", "province", "region", "customer_segment"]
MONEY_TEXT = ["profit", "discount", "shipping_cost", "product_base_margin"]
DAY_FIRST = "dd-MM-yyyy"
MONTH_FIRST = "M/d/yyyy"
MONEY = "decimal(38,10)"


def money_sum(c: Column) -> Column:
    """Exact sum of money values, returned as a double."""
    return F.sum(c.cast(MONEY)).cast("double")


def money_text_parse(lines: DataFrame, columns: Sequence[str] = MONEY_TEXT) -> DataFrame:
    return lines.select("row_id", *[X.parse_decimal_text(F.col(c)).alias(c) for c in columns])


def ship_days(lines: DataFrame) -> Column:
    order = F.try_to_date(F.col("order_date"), DAY_FIRST)
    ship = F.try_to_date(F.col("ship_date"), DAY_FIRST)
    return F.datediff(ship, order)


def late_flag(days: Column, allowed: int = 2) -> Column:
    """'Late' when shipped more than ``allowed`` days after ordering, null if unknown."""
    return F.when(days > allowed, F.lit("Late")).when(days.isNotNull(), F.lit("NotLate"))


def late_shipments(lines: DataFrame, allowed: int = 2) -> DataFrame:
    days = ship_days(lines)
    return lines.select("row_id", days.alias("days"), late_flag(days, allowed).alias("late"))


def with_return_status(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Adds ``status``: 'Returned' when the order is in ``returns``, else 'NotReturned'."""
    returned = returns.select("order_id").distinct().withColumn("_returned", F.lit(True))
    return (lines.join(returned, "order_id", "left")
            .withColumn("status", F.when(F.col("_returned"), F.lit("Returned"))
                        .otherwise(F.lit("NotReturned")))
            .drop("_returned"))


def lines_with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Full outer join of lines and returns on order id, orphans of both sides kept.

    Every line gives one row, also when its order was returned twice; every
    return without a line gives one row.
    """
    marked = returns.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("_returns"))
    joined = null_safe_full_join(lines.select("order_id", "row_id", F.lit(True).alias("_line")),
                                 marked, "order_id")
    rows = F.when(F.col("_line"), F.lit(1)).otherwise(F.col("_returns"))
    return (joined.withColumn("_row", F.explode(F.array_repeat(F.lit(0), rows)))
            .select("order_id", "row_id", F.when(F.col("_returns").isNotNull(), F.lit("Returned"))
                    .otherwise(F.lit("NotReturned")).alias("status")))


def attach_ids(facts: DataFrame, dim: DataFrame, attrs: Sequence[str], id_col: str) -> DataFrame:
    """Swap natural keys for the dimension id; nulls match nulls."""
    d = dim.select(id_col, *[F.col(a).alias("_d_" + a) for a in attrs])
    cond = [facts[a].eqNullSafe(d["_d_" + a]) for a in attrs]
    return facts.join(d, cond, "left").drop(*["_d_" + a for a in attrs])


def product_dimension(lines: DataFrame) -> DataFrame:
    return dense_dimension(lines, PRODUCT_ATTRS, "product_id")


def customer_dimension(lines: DataFrame) -> DataFrame:
    return dense_dimension(lines, CUSTOMER_ATTRS, "customer_id")


def build_fact(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    with_p = attach_ids(lines, products, PRODUCT_ATTRS, "product_id")
    return attach_ids(with_p, customers, CUSTOMER_ATTRS, "customer_id")


SUPERSTORE_FACT = ["row_id", "order_id", "order_date", "ship_date", "late", "status",
                   "order_quantity", "sales", "profit_value", "product_id", "customer_id"]


def _same(df: DataFrame) -> DataFrame:
    return df


def superstore_star(lines: DataFrame, returns: DataFrame,
                    materialize: Callable[[DataFrame], DataFrame] = _same) -> dict[str, DataFrame]:
    """Product, customer, return-status and sales tables of the order-line extract.

    ``materialize`` is applied to each dimension before the fact is built from
    it, so a publishing job computes every dimension once.
    """
    products = materialize(product_dimension(lines))
    customers = materialize(customer_dimension(lines))
    flagged = (with_return_status(lines, returns)
               .withColumn("late", late_flag(ship_days(lines)))
               .withColumn("profit_value", X.parse_decimal_text(F.col("profit")))
               .withColumn("order_date", F.try_to_date(F.col("order_date"), DAY_FIRST))
               .withColumn("ship_date", F.try_to_date(F.col("ship_date"), DAY_FIRST)))
    sales = build_fact(flagged, products, customers).select(*SUPERSTORE_FACT)
    status = with_return_status(lines.select("order_id").distinct(), returns)
    return {"product": products, "customer": customers, "return_status": status,
            "sales": sales}


UNDATED = "undated"  # sorts after every month
REFRESHED_DIMENSIONS = {"product": (PRODUCT_ATTRS, "product_id"), "customer": (CUSTOMER_ATTRS, "customer_id")}


def month_label() -> Column:
    """The batch that an order line belongs to: its calendar month, or ``UNDATED``."""
    return F.coalesce(F.date_format(F.try_to_date("order_date", DAY_FIRST), "yyyy-MM"), F.lit(UNDATED))


def add_new_members(table: BatchTable, lines: DataFrame, labels: list[str], attrs: Sequence[str], id_col: str) -> DataFrame:
    """Give ids to the dimension members that first appear in the batches ``labels``; returns the dimension.

    ``lines`` has the batch of each line in ``_batch``. New ids follow on the highest one, in
    the order of the batches and of ``attrs`` within one, so they do not depend on how many
    batches are loaded at once. Members that have an id keep it.
    """
    known = table.read()
    todo = sorted(set(labels) - table.labels())
    if not todo:
        return known
    seen = [F.col(a).eqNullSafe(F.col(f"_known_{a}")) for a in attrs]
    new = (lines.where(F.col("_batch").isin(todo)).groupBy(*attrs).agg(F.min("_batch").alias("_batch"))
           .join(known.select(*[F.col(a).alias(f"_known_{a}") for a in attrs]), seen, "left_anti"))
    highest = known.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_number(new, ["_batch", *attrs], id_col).withColumn(id_col, F.col(id_col) + highest)
    table.append(numbered, todo)
    return table.read()


def refresh_star(lines: DataFrame, tables: dict[str, BatchTable]) -> DataFrame:
    """Load the months of order lines that ``tables`` (product, customer, sales) lack; returns the fact.

    Each table records the months it holds. A load that stops between two tables is
    completed by the next one, and loading a month again changes nothing.
    """
    dated = lines.withColumn("_batch", month_label())
    labels = [r["_batch"] for r in dated.select("_batch").distinct().collect()]
    dims = {name: add_new_members(tables[name], dated, labels, *keys) for name, keys in REFRESHED_DIMENSIONS.items()}
    todo = sorted(set(labels) - tables["sales"].labels())
    if todo:
        new = dated.where(F.col("_batch").isin(todo)).withColumn("order_date", F.try_to_date("order_date", DAY_FIRST))
        tables["sales"].append(build_fact(new, dims["product"], dims["customer"]), todo)
    return tables["sales"].read()


SALES_DIMENSIONS = {
    "product": (["product_name", "product_category"], "productid"),
    "customer": (["customer_name", "customer_country"], "customerid"),
}


def sales_star(extract: DataFrame, dims: tuple[str, ...] = ("product", "customer"),
               materialize: Callable[[DataFrame], DataFrame] = _same) -> dict[str, DataFrame]:
    """Product, customer and sales tables of the flat sales extract (repeats kept).

    ``dims`` limits which dimensions are built and attached to the fact, so a
    report over one dimension does not number and join the other.
    """
    facts = extract.select(
        *[a for d in dims for a in SALES_DIMENSIONS[d][0]],
        F.try_to_date(F.col("order_date_day"), MONTH_FIRST).alias("orderdate"),
        F.col("product_order_price_total").alias("sales"))
    star = {}
    for d in dims:
        attrs, id_col = SALES_DIMENSIONS[d]
        star[d] = materialize(dense_dimension(extract, attrs, id_col))
        facts = attach_ids(facts, star[d], attrs, id_col)
    ids = [SALES_DIMENSIONS[d][1] for d in ("product", "customer") if d in dims]
    star["sales"] = facts.select("orderdate", "sales", *ids)
    return star


# ---------------------------------------------------------------- reports

def sales_by(star: dict[str, DataFrame], dim: str, id_col: str, name_col: str) -> DataFrame:
    """Total sales per name of a dimension, joined through the fact table."""
    joined = star["sales"].join(star[dim].select(id_col, name_col), id_col, "inner")
    return joined.groupBy(name_col).agg(money_sum(F.col("sales")).alias("sales"))


def profit_by_subcategory(lines: DataFrame) -> DataFrame:
    cleaned = F.trim(F.translate(F.col("profit"), ",", ""))
    value = F.when(cleaned.rlike(X.DECIMAL_TEXT), cleaned.try_cast(MONEY))
    return lines.groupBy("product_sub_category").agg(
        F.sum(value).cast("double").alias("profit"))


def returns_by_subcategory(lines: DataFrame, returns: DataFrame) -> DataFrame:
    flagged = with_return_status(lines.select("order_id", "product_sub_category"), returns)
    return flagged.groupBy("product_sub_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == "Returned").alias("n_returned"))


def late_by_subcategory(lines: DataFrame) -> DataFrame:
    flag = late_flag(ship_days(lines))
    return lines.groupBy("product_sub_category").agg(
        F.count_if(flag == "Late").alias("late"), F.count_if(flag == "NotLate").alias("not_late"))


def retail_monthly_report(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders, lines, sales, profit, late and returned shares per region and month.

    ``sales_growth_pct`` compares with the same month one year earlier; it is null without
    such a month. Lines without a real order date form one row per region.
    """
    ordered = F.try_to_date(F.col("order_date"), DAY_FIRST)
    late = late_flag(ship_days(lines))
    facts = with_return_status(lines.withColumn("late", late), returns).select(
        "region", F.year(ordered).alias("year"), F.month(ordered).alias("month"), "order_id", "sales", "status", "late",
        X.parse_decimal_text(F.col("profit")).alias("profit"))
    n_lines = F.count(F.lit(1))
    months = facts.groupBy("region", "year", "month").agg(
        F.count_distinct("order_id").alias("n_orders"), n_lines.alias("n_lines"),
        money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
        pct(F.count_if(F.col("late") == "Late"), F.count("late")).alias("late_pct"),
        pct(F.count_if(F.col("status") == "Returned"), n_lines).alias("returned_pct"))
    before = months.select(F.col("region").alias("_region"), (F.col("year") + 1).alias("_year"),
                           F.col("month").alias("_month"), F.col("sales").alias("_before"))
    same = (F.col("region").eqNullSafe(F.col("_region")) & (F.col("year") == F.col("_year"))
            & (F.col("month") == F.col("_month")))
    growth = F.when(F.col("_before") != 0, 100.0 * (F.col("sales") - F.col("_before")) / F.col("_before"))
    return (months.join(before, same, "left").withColumn("sales_growth_pct", growth)
            .drop("_region", "_year", "_month", "_before"))
