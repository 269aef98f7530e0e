"""The shared sales table and reports on it.

``sales_facts`` has one row per product in an order, from lines that follow
the shop's rules; ``rejected_lines`` has the others with the reason. Reports
that read the stored table need no joins of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.sources.tables import Shop

_LINE = ["order_id", "product_id"]


def _checked_pairs(shop: Shop) -> DataFrame:
    """One row per order and product on a line, with what the shop knows of both and ``reason``, NULL for good lines.

    Quantities are compared by aggregates, so that repeated lines are combined before any are moved.
    """
    known = F.count("quantity")
    conflict = (F.min("quantity") < F.max("quantity")) | ((known > 0) & (known < F.count(F.lit(1))))
    pairs = shop.order_lines.groupBy(*_LINE).agg(F.min("quantity").alias("quantity"), conflict.alias("conflict"))
    products = shop.products.select(F.col("id").alias("product_id"), "price", "type_id", F.lit(True).alias("has_product"))
    orders = shop.orders.select(F.col("id").alias("order_id"), "order_date", "customer_id", F.lit(True).alias("has_order"))
    reason = (
        F.when(F.col("conflict"), "key_conflict")
        .when(F.col("has_product").isNull(), "unknown_product")
        .when(F.col("has_order").isNull(), "unknown_order")
    )
    return pairs.join(products, "product_id", "left").join(orders, "order_id", "left").withColumn("reason", reason)


def sales_facts(shop: Shop) -> DataFrame:
    """One row per order and product, with date, customer, type, price and revenue.

    Copies of a line count once. A customer or type that the shop does not
    list is NULL, and so is revenue without a price or a quantity; rows are
    kept whatever is missing.
    """
    customers = shop.customers.select(F.col("id").alias("customer_id"), F.col("id").alias("known_customer"))
    types = shop.product_types.select(F.col("id").alias("type_id"), F.col("id").alias("known_type"))
    return (
        _checked_pairs(shop).where(F.col("reason").isNull())
        .join(customers, "customer_id", "left").join(types, "type_id", "left")
        .select(
            "order_id", "product_id", "order_date", F.col("known_customer").alias("customer_id"),
            F.col("known_type").alias("type_id"), "quantity", "price", (F.col("quantity") * F.col("price")).alias("revenue"),
        )
    )


def rejected_lines(shop: Shop) -> DataFrame:
    """The distinct order lines that ``sales_facts`` leaves out, with the first ``reason`` that applies.

    ``key_conflict``: lines of one order and product differ in quantity, where
    NULL differs from a number. ``unknown_product``, ``unknown_order``: the
    shop does not list it.
    """
    reasons = _checked_pairs(shop).where(F.col("reason").isNotNull()).select(*_LINE, "reason")
    return shop.order_lines.select(*_LINE, "quantity").distinct().join(reasons, _LINE)


SALES_FACTS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, quantity FROM shop_order_lines),
single AS (SELECT order_id, product_id FROM lines GROUP BY ALL HAVING count(*) = 1)
SELECT l.order_id, l.product_id, o.order_date, c.id AS customer_id, t.id AS type_id,
       l.quantity, p.price, l.quantity * p.price AS revenue
FROM lines l
JOIN single USING (order_id, product_id)
JOIN shop_products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN shop_customers c ON c.id = o.customer_id
LEFT JOIN shop_product_types t ON t.id = p.type_id
"""

REJECTED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, quantity FROM shop_order_lines)
SELECT l.order_id, l.product_id, l.quantity,
       CASE WHEN (SELECT count(*) FROM lines m WHERE m.order_id = l.order_id AND m.product_id = l.product_id) > 1
            THEN 'key_conflict'
            WHEN l.product_id NOT IN (SELECT id FROM shop_products) THEN 'unknown_product'
            WHEN l.order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order' END AS reason
FROM lines l
WHERE reason IS NOT NULL
"""


def _level(columns: list[str]) -> Column:
    """The names of the columns that a row is grouped by, ``all`` for the grand total."""
    kept = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    return F.when(kept == "", "all").otherwise(kept)


def revenue_subtotals(facts: DataFrame) -> DataFrame:
    """Units and revenue by type, product and month, with all their subtotals.

    ``level`` names the columns a row is grouped by. The others are NULL; a
    NULL in a named column stands for sales without a known type or date.
    Sums over nothing but NULLs are NULL. Sales are summed at the finest level
    first, so that only those sums are repeated for each level.
    """
    keys = ["type_id", "product_id", "month"]
    finest = (
        facts.groupBy("type_id", "product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    levels = [keys, ["type_id", "product_id"], ["type_id", "month"], ["type_id"], ["month"], []]
    return finest.groupingSets(levels, *keys).agg(
        _level(keys).alias("level"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    ).select("level", *keys, "units", "revenue")


REVENUE_SUBTOTALS_SQL = f"""
WITH facts AS ({SALES_FACTS_SQL}),
f AS (SELECT type_id, product_id, date_trunc('month', order_date)::DATE AS month, quantity, revenue FROM facts)
SELECT 'type_id,product_id,month' AS level, type_id, product_id, month, sum(quantity)::BIGINT AS units, sum(revenue)::BIGINT AS revenue
FROM f GROUP BY type_id, product_id, month
UNION ALL SELECT 'type_id,product_id', type_id, product_id, NULL, sum(quantity), sum(revenue) FROM f GROUP BY type_id, product_id
UNION ALL SELECT 'type_id,month', type_id, NULL, month, sum(quantity), sum(revenue) FROM f GROUP BY type_id, month
UNION ALL SELECT 'type_id', type_id, NULL, NULL, sum(quantity), sum(revenue) FROM f GROUP BY type_id
UNION ALL SELECT 'month', NULL, NULL, month, sum(quantity), sum(revenue) FROM f GROUP BY month
UNION ALL SELECT 'all', NULL, NULL, NULL, sum(quantity), sum(revenue) FROM f
"""


def customer_cohorts(shop: Shop) -> DataFrame:
    """For the customers who first ordered in a month, how many order again in each later month.

    A row per ``cohort`` and later ``month`` (first days of months) up to the
    last month with orders, with 0 where nobody ordered. Orders without a date
    or a listed customer do not count. Orders are first reduced to the months
    in which each customer ordered, so a busy customer is no larger than others.
    """
    customers = shop.customers.select(F.col("id").alias("customer_id"))
    months = (
        shop.orders.where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
        .join(customers, "customer_id", "left_semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    counts = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "customers")))
    # From here on there is a row per cohort, as many as the shop has months.
    cohorts = counts.groupBy("cohort").agg(by_month.alias("by_month"), F.max("month").alias("latest"))
    last = F.max("latest").over(Window.partitionBy(F.lit(0)))
    later = F.sequence(F.add_months("cohort", 1), F.col("last"), F.expr("interval 1 month"))
    return (
        cohorts.withColumn("last", last).where("cohort < last")
        .select("cohort", "by_month", F.explode(later).alias("month"))
        .select("cohort", "month", F.col("by_month")[F.col("cohort")].alias("cohort_size"),
                F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)).alias("customers"))
    )


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month FROM shop_orders
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers)),
firsts AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
later AS (SELECT cohort, cohort_size, unnest(generate_series(cohort + INTERVAL 1 MONTH, (SELECT max(month) FROM o), INTERVAL 1 MONTH))::DATE AS month
          FROM sizes)
SELECT l.cohort, l.month, l.cohort_size,
       (SELECT count(DISTINCT o.customer_id) FROM o JOIN firsts f USING (customer_id)
        WHERE f.cohort = l.cohort AND o.month = l.month) AS customers
FROM later l
"""
