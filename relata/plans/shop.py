"""Shop reports: purchases, prices and revenue.

Order lines are the fact table; one product can sit on a large share of them.
Reports therefore reduce lines by their own keys before they meet a
dimension (partial aggregation collapses a hot product map-side), replace
per-customer windows by an aggregate joined back on (customer, price), and
leave join strategy to Spark's size-checked broadcast and adaptive skew
handling.

Each ``*_SQL`` constant or ``*_sql`` function is the report written for DuckDB
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.operators.expand import repeat_rows
from relata.session import shared_dir
from relata.operators.ordering import join_null_safe
from relata.operators.spread import even_parts
from relata.sources.tables import Shop


def _bigint(c: Column) -> Column:
    return c.cast("bigint")


def purchase_frequency(shop: Shop, type_id: int = 1) -> DataFrame:
    """Units sold of every product of one type, unsold as 0, fewest first."""
    units = shop.order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        shop.products.where(F.col("type_id") == F.lit(type_id))
        .select("id", "name")
        .join(units.withColumnRenamed("product_id", "id"), "id", "left")
        .select("id", "name", _bigint(F.coalesce("units", F.lit(0))).alias("purchase_frequency"))
        .orderBy(F.asc("purchase_frequency"), F.asc("id"))
    )


def purchase_frequency_sql(type_id: int = 1) -> str:
    return f"""
SELECT p.id, p.name, coalesce(sum(l.quantity), 0)::BIGINT AS purchase_frequency
FROM shop_products p LEFT JOIN shop_order_lines l ON l.product_id = p.id
WHERE p.type_id = {int(type_id)}
GROUP BY p.id, p.name
ORDER BY purchase_frequency, p.id
"""


def _customer_lines(shop: Shop, type_id: int) -> DataFrame:
    """Lines of products of one type with an existing order, and the order's known customer."""
    products = shop.products.where(F.col("type_id") == F.lit(type_id)).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price"
    )
    orders = shop.orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("order_customer"))
    customers = shop.customers.select(F.col("id").alias("customer_id"), "name")
    return (
        shop.order_lines.select("product_id", "order_id")
        .join(products, "product_id")
        .join(orders, "order_id")
        .join(customers, F.col("order_customer") == F.col("customer_id"), "left")
        .select("customer_id", "name", "product_name", "price")
    )


def customer_products(shop: Shop, type_id: int = 1) -> DataFrame:
    """Every sold line of one type with its customer, by customer then falling price."""
    return _customer_lines(shop, type_id).orderBy(
        F.col("customer_id").asc_nulls_last(), F.col("price").desc_nulls_first(),
        F.col("product_name").asc_nulls_last(),
    )


def _customer_lines_sql(type_id: int) -> str:
    return f"""
SELECT c.id AS customer_id, c.name, p.name AS product_name, p.price
FROM shop_order_lines l
JOIN shop_products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN shop_customers c ON c.id = o.customer_id
WHERE p.type_id = {int(type_id)}
"""


def customer_products_sql(type_id: int = 1) -> str:
    return _customer_lines_sql(type_id) + "ORDER BY customer_id ASC NULLS LAST, price DESC NULLS FIRST"


def customer_min_price(shop: Shop, type_id: int = 1) -> DataFrame:
    """Lowest price among each customer's purchases of one type; NULL customers form one group."""
    return _customer_lines(shop, type_id).groupBy("customer_id").agg(F.min("price").alias("min_price"))


def customer_min_price_sql(type_id: int = 1) -> str:
    return f"SELECT customer_id, min(price) AS min_price FROM ({_customer_lines_sql(type_id)}) GROUP BY customer_id"


ROWS_PER_TASK = 8_000_000


def min_price_matches(shop: Shop, type_id: int = 1) -> DataFrame:
    """Each purchase line repeated once per customer whose minimum equals its price.

    The purchase lines are stored once, as everything else follows from them.
    Minimums are first counted per price, so the join is one-to-one on price
    and no many-to-many shuffle happens. The output is many times larger than
    the lines, so partitions are sized by output rows rather than input
    bytes: about ``ROWS_PER_TASK`` each, from the exact output count, and
    ``repeat_rows`` spreads each line's copies in bounded pieces, so a price
    that is every customer's minimum cannot load one task with its copies.
    """
    shared_dir(shop.products.sparkSession)
    lines = _customer_lines(shop, type_id).checkpoint()
    per_price = (
        lines.groupBy("customer_id").agg(F.min("price").alias("min_price")).where(F.col("min_price").isNotNull())
        .groupBy("min_price").agg(F.count(F.lit(1)).alias("customers"))
    )
    matched = lines.join(per_price, F.col("price") == F.col("min_price"))
    total = (
        lines.groupBy("price").agg(F.count(F.lit(1)).alias("_lines"))
        .join(per_price, F.col("price") == F.col("min_price"))
        .agg(F.sum(F.col("_lines") * F.col("customers")))
        .first()[0]
    ) or 0
    floor = int(matched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(floor, -(-total // ROWS_PER_TASK))
    return repeat_rows(matched, "customers", partitions=parts).select(
        "customer_id", "name", "product_name", "price"
    )


def min_price_matches_sql(type_id: int = 1) -> str:
    lines = _customer_lines_sql(type_id)
    return f"""
SELECT l.customer_id, l.name, l.product_name, l.price
FROM ({lines}) l
JOIN (SELECT customer_id, min(price) AS min_price FROM ({lines}) GROUP BY customer_id) m
  ON l.price = m.min_price
"""


def cheapest_per_customer(shop: Shop, type_id: int = 1) -> DataFrame:
    """Each customer's cheapest purchase lines of one type, ties and repeats kept.

    The minimum is an aggregate joined back on (customer, price), so a
    customer with a large share of the lines is not sorted in one task.
    """
    lines = _customer_lines(shop, type_id)
    mins = customer_min_price(shop, type_id).where(F.col("min_price").isNotNull())
    return (
        join_null_safe(lines, mins.withColumnRenamed("min_price", "price"), ["customer_id", "price"])
        .select("customer_id", "name", "product_name", "price")
    )


def cheapest_per_customer_sql(type_id: int = 1) -> str:
    lines = _customer_lines_sql(type_id)
    return f"""
SELECT l.customer_id, l.name, l.product_name, l.price
FROM ({lines}) l
JOIN (SELECT customer_id, min(price) AS min_price FROM ({lines}) GROUP BY customer_id) m
  ON l.customer_id IS NOT DISTINCT FROM m.customer_id AND l.price = m.min_price
"""


# --- revenue -------------------------------------------------------------------

def _units_by(shop: Shop, keys: list[str]) -> DataFrame:
    """Lines with an existing order, summed per (keys..., product_id) with the order's columns available."""
    orders = shop.orders.select(F.col("id").alias("order_id"), "order_date", "customer_id")
    return (
        shop.order_lines.select("product_id", "order_id", "quantity")
        .join(orders, "order_id")
        .groupBy(*keys, "product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def _priced(units: DataFrame, shop: Shop) -> DataFrame:
    """Attach the product's price and type; revenue of a (.., product) group is units x price."""
    products = shop.products.select(F.col("id").alias("product_id"), "price", "type_id")
    return units.join(products, "product_id").withColumn("revenue", F.col("units") * F.col("price"))


def _orders_with_sums(shop: Shop, how: str) -> DataFrame:
    """Orders with the ``units`` and ``revenue`` of their lines for existing products, joined by ``how``.

    Most orders have few lines, so summing before the shuffle would hold nearly every
    line in memory and save nothing. Lines and orders are dealt out by order instead.
    """
    parts = even_parts(shop.order_lines, shop.orders)
    products = shop.products.select(F.col("id").alias("product_id"), "price")
    sums = (
        shop.order_lines.join(products, "product_id")
        .select(F.col("order_id").alias("id"), "quantity", (F.col("quantity") * F.col("price")).alias("revenue"))
        .repartition(parts, "id")
        .groupBy("id")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    return shop.orders.repartition(parts, "id").join(sums.hint("shuffle_hash"), "id", how)


def daily_revenue(shop: Shop) -> DataFrame:
    """Revenue (quantity x price) of all sold lines per order date; NULL dates form one group."""
    return (
        _priced(_units_by(shop, ["order_date"]), shop)
        .groupBy(F.col("order_date").alias("date"))
        .agg(_bigint(F.sum("revenue")).alias("day_sum"))
    )


DAILY_REVENUE_SQL = """
SELECT o.order_date AS date, sum(l.quantity * p.price)::BIGINT AS day_sum
FROM shop_order_lines l
JOIN shop_products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
GROUP BY o.order_date
"""


def daily_revenue_change(shop: Shop, zero_days: str = "fail") -> DataFrame:
    """Each sales date's revenue, change since the previous sales date, and that change in % of the day.

    The window runs over one row per date - a table bounded by the calendar,
    not by the number of lines - so an unpartitioned window is cheap here. A
    day whose revenue is 0 raises a division error, as the percentage is of
    the current day; with ``zero_days="null"`` its percentage is NULL instead.
    """
    if zero_days not in ("fail", "null"):
        raise ValueError("zero_days must be 'fail' or 'null'")
    daily = daily_revenue(shop)
    by_date = Window.orderBy(F.col("date").asc_nulls_last())
    diff = F.col("day_sum") - F.lag("day_sum", 1, 0).over(by_date)
    on_zero = (
        F.raise_error(F.lit("division by zero: a sales date has zero revenue"))
        if zero_days == "fail" else F.lit(None).cast("double")
    )
    pct = F.when(F.col("day_sum") == F.lit(0), on_zero).otherwise(
        F.col("difference") / F.col("day_sum").cast("double") * F.lit(100.0)
    )
    return (
        daily.withColumn("difference", _bigint(diff))
        .withColumn("percent_dif", pct.cast("double"))
        .orderBy(F.col("date").asc_nulls_last())
    )


DAILY_REVENUE_CHANGE_SQL = f"""
SELECT date, day_sum,
       (day_sum - lag(day_sum, 1, 0) OVER (ORDER BY date ASC NULLS LAST))::BIGINT AS difference,
       (day_sum - lag(day_sum, 1, 0) OVER (ORDER BY date ASC NULLS LAST)) / day_sum::DOUBLE * 100.0 AS percent_dif
FROM ({DAILY_REVENUE_SQL})
ORDER BY date ASC NULLS LAST
"""


def revenue_by_product_type(shop: Shop) -> DataFrame:
    """Units and revenue per product type over all sold lines."""
    per_product = _priced(_units_by(shop, []), shop)
    types = shop.product_types.select(F.col("id").alias("type_id"), "type_name")
    return (
        per_product.groupBy("type_id")
        .agg(_bigint(F.sum("units")).alias("units"), _bigint(F.sum("revenue")).alias("revenue"))
        .join(types, "type_id", "left")
        .select("type_id", "type_name", "units", "revenue")
    )


REVENUE_BY_PRODUCT_TYPE_SQL = """
SELECT p.type_id, t.type_name, sum(l.quantity)::BIGINT AS units, sum(l.quantity * p.price)::BIGINT AS revenue
FROM shop_order_lines l
JOIN shop_products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN shop_product_types t ON t.id = p.type_id
GROUP BY p.type_id, t.type_name
"""


def monthly_revenue(shop: Shop) -> DataFrame:
    """Distinct orders, units and revenue per calendar month of the order date."""
    return (
        _orders_with_sums(shop, "inner").groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            _bigint(F.count(F.lit(1))).alias("orders"),
            _bigint(F.sum("units")).alias("units"),
            _bigint(F.sum("revenue")).alias("revenue"),
        )
    )


MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, count(DISTINCT o.id)::BIGINT AS orders,
       sum(l.quantity)::BIGINT AS units, sum(l.quantity * p.price)::BIGINT AS revenue
FROM shop_order_lines l
JOIN shop_products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
GROUP BY 1
"""


def order_totals(shop: Shop) -> DataFrame:
    """Every order's line count, units and total price; 0, never NULL."""
    prices = shop.products.select(F.col("id").alias("product_id"), "price")
    per_order = (
        shop.order_lines.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
        .join(prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("price")).alias("total"),
        )
    )
    zero = F.lit(0)
    return (
        shop.orders.select("id")
        .join(per_order.withColumnRenamed("order_id", "id"), "id", "left")
        .select(
            "id",
            _bigint(F.coalesce("lines", zero)).alias("lines"),
            _bigint(F.coalesce("units", zero)).alias("units"),
            _bigint(F.coalesce("total", zero)).alias("total"),
        )
    )


ORDER_TOTALS_SQL = """
SELECT o.id, count(l.order_id)::BIGINT AS lines, coalesce(sum(l.quantity), 0)::BIGINT AS units,
       coalesce(sum(l.quantity * p.price), 0)::BIGINT AS total
FROM shop_orders o
LEFT JOIN shop_order_lines l ON l.order_id = o.id
LEFT JOIN shop_products p ON p.id = l.product_id
GROUP BY o.id
"""


def customer_first_orders(shop: Shop) -> DataFrame:
    """Each customer's first order, its total, and the days until the second order.

    Orders count when both customer_id and order_date are known. Per
    customer_id, the first order is the earliest by (order_date, id) and the
    second the next one. ``first_total`` is the sum of quantity x price over
    the first order's lines whose product exists (0 when none add anything);
    ``second_date`` and ``days_to_second`` are NULL for one-order customers.

    Both orders are partial ``min`` aggregates per customer, so a customer
    with a third of all orders is combined map-side; only the lines of
    first orders are totalled, per order, before they meet the customers.
    """
    orders = shop.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "id", "customer_id", "order_date"
    )
    key = F.struct("order_date", "id")
    first = orders.groupBy("customer_id").agg(F.min(key).alias("_f")).select(
        "customer_id", F.col("_f.id").alias("first_order_id"), F.col("_f.order_date").alias("first_date")
    )
    rest = orders.join(first.select(F.col("first_order_id").alias("id")), "id", "left_anti")
    second = rest.groupBy("customer_id").agg(F.min(key).alias("_s")).select(
        "customer_id", F.col("_s.order_date").alias("second_date")
    )
    products = shop.products.select(F.col("id").alias("product_id"), "price")
    totals = (
        shop.order_lines.select("order_id", "product_id", "quantity")
        .join(first.select(F.col("first_order_id").alias("order_id")), "order_id", "left_semi")
        .join(products, "product_id")
        .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_total"))
    )
    return (
        first.join(second, "customer_id", "left")
        .join(totals, F.col("first_order_id") == F.col("order_id"), "left")
        .select(
            "customer_id", "first_order_id", "first_date",
            _bigint(F.coalesce(F.col("_total"), F.lit(0))).alias("first_total"),
            "second_date",
            F.datediff("second_date", "first_date").alias("days_to_second"),
        )
    )


CUSTOMER_FIRST_ORDERS_SQL = """
WITH o AS (SELECT id, customer_id, order_date FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, id) AS rn FROM o),
t AS (SELECT l.order_id, sum(l.quantity * p.price) AS total
      FROM shop_order_lines l JOIN shop_products p ON p.id = l.product_id GROUP BY l.order_id)
SELECT f.customer_id, f.id AS first_order_id, f.order_date AS first_date,
       coalesce(t.total, 0)::BIGINT AS first_total, s.order_date AS second_date,
       (s.order_date - f.order_date)::INTEGER AS days_to_second
FROM r f
LEFT JOIN r s ON s.customer_id = f.customer_id AND s.rn = 2
LEFT JOIN t ON t.order_id = f.id
WHERE f.rn = 1
"""


def customer_spend(shop: Shop) -> DataFrame:
    """Every customer's order count and total spend; 0, never NULL."""
    per_customer = (
        _orders_with_sums(shop, "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("spend"))
    )
    zero = F.lit(0)
    return (
        shop.customers.select("id")
        .join(per_customer.withColumnRenamed("customer_id", "id"), "id", "left")
        .select(
            "id",
            _bigint(F.coalesce("orders", zero)).alias("orders"),
            _bigint(F.coalesce("spend", zero)).alias("spend"),
        )
    )


CUSTOMER_SPEND_SQL = """
SELECT c.id,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.id)::BIGINT AS orders,
       coalesce((SELECT sum(l.quantity * p.price) FROM shop_orders o
                 JOIN shop_order_lines l ON l.order_id = o.id
                 JOIN shop_products p ON p.id = l.product_id
                 WHERE o.customer_id = c.id), 0)::BIGINT AS spend
FROM shop_customers c
"""


def unsold_products(shop: Shop) -> DataFrame:
    """Products on no order line."""
    sold = shop.order_lines.select(F.col("product_id").alias("id")).distinct()
    return shop.products.select("id", "name", "type_id", "price").join(sold, "id", "left_anti")


UNSOLD_PRODUCTS_SQL = """
SELECT id, name, type_id, price FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.product_id = p.id)
"""


def normalised_email(c: Column) -> Column:
    """Email without surrounding white space, in Unicode lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def shared_emails(shop: Shop) -> DataFrame:
    """Normalised email addresses held by two or more distinct customers."""
    return (
        shop.customers.select(normalised_email(F.col("email")).alias("email"), "id")
        .where(F.col("email").isNotNull() & (F.col("email") != F.lit("")))
        .distinct()
        .groupBy("email").agg(_bigint(F.count(F.lit(1))).alias("customers"))
        .where(F.col("customers") >= 2)
    )


SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT id)::BIGINT AS customers
FROM shop_customers
WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""
