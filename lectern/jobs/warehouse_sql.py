"""Reference SQL (DuckDB dialect) for the retail warehouse jobs."""


def _decimal_text(col: str, as_type: str = "DOUBLE") -> str:
    cleaned = f"trim(replace({col}, ',', ''))"
    return (f"CASE WHEN regexp_matches({cleaned}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST({cleaned} AS {as_type}) END")


_DAYS = ("date_diff('day', CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE), "
         "CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE))")

_LATE = (f"CASE WHEN {_DAYS} > 2 THEN 'Late' WHEN {_DAYS} IS NOT NULL THEN 'NotLate' END")

_DIMS = """
product AS (
  SELECT row_number() OVER (ORDER BY product_name ASC NULLS LAST,
                            product_category ASC NULLS LAST,
                            product_sub_category ASC NULLS LAST) AS product_id, *
  FROM (SELECT DISTINCT product_name, product_category, product_sub_category
        FROM superstore_lines)
),
customer AS (
  SELECT row_number() OVER (ORDER BY customer_name ASC NULLS LAST, province ASC NULLS LAST,
                            region ASC NULLS LAST, customer_segment ASC NULLS LAST)
           AS customer_id, *
  FROM (SELECT DISTINCT customer_name, province, region, customer_segment
        FROM superstore_lines)
),
fact AS (
  SELECT l.*, p.product_id, c.customer_id
  FROM superstore_lines l
  LEFT JOIN product p ON l.product_name IS NOT DISTINCT FROM p.product_name
       AND l.product_category IS NOT DISTINCT FROM p.product_category
       AND l.product_sub_category IS NOT DISTINCT FROM p.product_sub_category
  LEFT JOIN customer c ON l.customer_name IS NOT DISTINCT FROM c.customer_name
       AND l.province IS NOT DISTINCT FROM c.province
       AND l.region IS NOT DISTINCT FROM c.region
       AND l.customer_segment IS NOT DISTINCT FROM c.customer_segment
)"""

_SALES_STAR = """
sp AS (
  SELECT row_number() OVER (ORDER BY product_name ASC NULLS LAST,
                            product_category ASC NULLS LAST) AS productid, *
  FROM (SELECT DISTINCT product_name, product_category FROM sales_extract)
),
sc AS (
  SELECT row_number() OVER (ORDER BY customer_name ASC NULLS LAST,
                            customer_country ASC NULLS LAST) AS customerid, *
  FROM (SELECT DISTINCT customer_name, customer_country FROM sales_extract)
),
sfact AS (
  SELECT CAST(try_strptime(e.order_date_day, '%m/%d/%Y') AS DATE) AS orderdate,
         e.product_order_price_total AS sales, p.productid, c.customerid
  FROM sales_extract e
  LEFT JOIN sp p ON e.product_name IS NOT DISTINCT FROM p.product_name
       AND e.product_category IS NOT DISTINCT FROM p.product_category
  LEFT JOIN sc c ON e.customer_name IS NOT DISTINCT FROM c.customer_name
       AND e.customer_country IS NOT DISTINCT FROM c.customer_country
)"""

NULL_SAFE_FULL_JOIN = """
SELECT coalesce(l.order_id, r.order_id) AS order_id, l.row_id,
       CASE WHEN r.m THEN 'Returned' ELSE 'NotReturned' END AS status
FROM (SELECT order_id, row_id FROM superstore_lines) l
FULL OUTER JOIN (SELECT order_id, true AS m FROM order_returns) r
  ON l.order_id IS NOT DISTINCT FROM r.order_id"""

MONEY_TEXT_PARSE = ("SELECT row_id, " + ", ".join(
    f"{_decimal_text(c)} AS {c}"
    for c in ["profit", "discount", "shipping_cost", "product_base_margin"])
    + " FROM superstore_lines")

LATE_SHIPMENTS = f"SELECT row_id, CAST({_DAYS} AS INTEGER) AS days, {_LATE} AS late " \
                 "FROM superstore_lines"

RETURN_STATUS = """
SELECT row_id, order_id,
       CASE WHEN order_id IN (SELECT order_id FROM order_returns) THEN 'Returned'
            ELSE 'NotReturned' END AS status
FROM superstore_lines"""

BUILD_DIMENSION = "WITH " + _DIMS + " SELECT * FROM product"

BUILD_FACT = "WITH " + _DIMS + " SELECT row_id, product_id, customer_id FROM fact"

PROFIT_BY_SUBCATEGORY = ("SELECT product_sub_category, CAST(sum("
                         + _decimal_text("profit", "DECIMAL(38,10)")
                         + ") AS DOUBLE) AS profit FROM superstore_lines "
                         "GROUP BY product_sub_category")

RETURNS_BY_SUBCATEGORY = """
SELECT product_sub_category, count(*) AS n_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_returns)) AS n_returned
FROM superstore_lines GROUP BY product_sub_category"""

LATE_BY_SUBCATEGORY = (f"SELECT product_sub_category, count(*) FILTER (WHERE {_LATE} = 'Late') "
                       f"AS late, count(*) FILTER (WHERE {_LATE} = 'NotLate') AS not_late "
                       "FROM superstore_lines GROUP BY product_sub_category")

SALES_BY_CUSTOMER = "WITH " + _SALES_STAR + """
SELECT c.customer_name, CAST(sum(CAST(f.sales AS DECIMAL(38,10))) AS DOUBLE) AS sales
FROM sfact f JOIN sc c ON c.customerid = f.customerid GROUP BY c.customer_name"""

SALES_BY_PRODUCT = "WITH " + _SALES_STAR + """
SELECT p.product_name, CAST(sum(CAST(f.sales AS DECIMAL(38,10))) AS DOUBLE) AS sales
FROM sfact f JOIN sp p ON p.productid = f.productid GROUP BY p.product_name"""

SUPERSTORE_STAR_LOAD = "WITH " + _DIMS + f"""
SELECT row_id, order_id, CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date,
       CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE) AS ship_date, {_LATE} AS late,
       CASE WHEN order_id IN (SELECT order_id FROM order_returns) THEN 'Returned'
            ELSE 'NotReturned' END AS status,
       order_quantity, sales, {_decimal_text('profit')} AS profit_value, product_id, customer_id
FROM fact"""

SALES_STAR_LOAD = "WITH " + _SALES_STAR + " SELECT * FROM sfact"

SUPERSTORE_STAR_REFRESH = """
WITH l AS (
  SELECT *, CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS d,
         coalesce(strftime(try_strptime(order_date, '%d-%m-%Y'), '%Y-%m'), 'undated') AS batch
  FROM superstore_lines
),
p AS (
  SELECT row_number() OVER (ORDER BY batch, product_name NULLS LAST, product_category NULLS LAST,
                            product_sub_category NULLS LAST) AS product_id, *
  FROM (SELECT product_name, product_category, product_sub_category, min(batch) AS batch
        FROM l GROUP BY ALL)
),
c AS (
  SELECT row_number() OVER (ORDER BY batch, customer_name NULLS LAST, province NULLS LAST,
                            region NULLS LAST, customer_segment NULLS LAST) AS customer_id, *
  FROM (SELECT customer_name, province, region, customer_segment, min(batch) AS batch
        FROM l GROUP BY ALL)
)
SELECT l.row_id, l.d AS order_date, l.sales, p.product_id, c.customer_id
FROM l
JOIN p ON l.product_name IS NOT DISTINCT FROM p.product_name
      AND l.product_category IS NOT DISTINCT FROM p.product_category
      AND l.product_sub_category IS NOT DISTINCT FROM p.product_sub_category
JOIN c ON l.customer_name IS NOT DISTINCT FROM c.customer_name AND l.province IS NOT DISTINCT FROM c.province
      AND l.region IS NOT DISTINCT FROM c.region AND l.customer_segment IS NOT DISTINCT FROM c.customer_segment"""

CUSTOMER_ADDRESS_HISTORY = """
WITH l AS (
  SELECT *, CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS d FROM superstore_lines
  WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL
),
addresses AS (
  SELECT customer_name, d, province, region, customer_segment FROM l
  QUALIFY row_number() OVER (PARTITION BY customer_name, d ORDER BY row_id DESC, province DESC NULLS LAST,
                             region DESC NULLS LAST, customer_segment DESC NULLS LAST) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY d)
          - row_number() OVER (PARTITION BY customer_name, province, region, customer_segment ORDER BY d) AS island
  FROM addresses
),
versions AS (
  SELECT customer_name, province, region, customer_segment, min(d) AS valid_from
  FROM numbered GROUP BY customer_name, province, region, customer_segment, island
),
dated AS (
  SELECT *, row_number() OVER w AS version, CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to
  FROM versions WINDOW w AS (PARTITION BY customer_name ORDER BY valid_from)
)
SELECT v.customer_name, v.version, v.province, v.region, v.customer_segment, v.valid_from, v.valid_to,
       count(*) AS n_lines, sum(l.sales) AS sales
FROM dated v JOIN l ON l.customer_name IS NOT DISTINCT FROM v.customer_name
 AND l.d >= v.valid_from AND (v.valid_to IS NULL OR l.d <= v.valid_to)
GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT order_id, product_name FROM superstore_lines),
bought AS (SELECT product_name, count(order_id) AS n FROM items GROUP BY product_name),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n_orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, n_orders, n_orders / a.n AS confidence_ab, n_orders / b.n AS confidence_ba,
       n_orders * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN bought a ON a.product_name = product_a JOIN bought b ON b.product_name = product_b"""
