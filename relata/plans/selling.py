"""What to offer, whom to write to and what to expect: suggestions, customer scores and a revenue forecast.

Each ``*_SQL`` constant or ``*_sql`` function is the report written for DuckDB
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.operators.ordering import number_rows
from relata.operators.spread import even_parts
from relata.plans.shop import DAILY_REVENUE_SQL, daily_revenue
from relata.session import shared_dir
from relata.sources.tables import Shop

FORECAST_DAYS = 28
TOP_SCORE = 5
SKETCH_SIZE = 800  # errs by less than 0.005 in the share of orders


def bought_together(shop: Shop, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products most often in the same orders, by share of orders holding either.

    Repeated lines count once. Each pair is counted in one direction, partly
    before the shuffle, and turned round afterwards. Lines are dealt out by
    order once, which serves all steps up to the pairs.
    """
    shared_dir(shop.orders.sparkSession)
    parts = even_parts(shop.order_lines)
    orders = shop.orders.select(F.col("id").alias("order_id")).repartition(parts, "order_id")
    bought = (
        shop.order_lines.select("order_id", "product_id")
        .join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .repartition(parts, "order_id")
        .join(orders.hint("shuffle_hash"), "order_id", "left_semi")
        .distinct()
        .checkpoint()
    )
    pairs = (
        bought.join(bought.select("order_id", F.col("product_id").alias("other_id")), "order_id")
        .where(F.col("product_id") < F.col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("size")).hint("shuffle_hash")
    either = F.col("size") + F.col("other_size") - F.col("orders")
    scored = (
        pairs.join(sizes, "product_id")
        .join(sizes.select(F.col("product_id").alias("other_id"), F.col("size").alias("other_size")).hint("shuffle_hash"), "other_id")
        .withColumn("similarity", F.col("orders") / either)
    )
    turned = F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"))
    both_ways = scored.select(F.inline(F.array(F.struct("product_id", "other_id"), turned)), "orders", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_id")
    return (
        both_ways.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "other_id", "orders", "similarity")
    )


def bought_together_sql(k: int = 5) -> str:
    return f"""
WITH bought AS (
  SELECT DISTINCT order_id, product_id FROM shop_order_lines
  WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM shop_products)),
sizes AS (SELECT product_id, count(*) AS size FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, p.orders / (s.size + o.size - p.orders)::DOUBLE AS similarity
  FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes o ON o.product_id = p.other_id)
SELECT product_id, row_number() OVER best AS rank, other_id, orders, similarity
FROM scored WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, other_id)
QUALIFY rank <= {int(k)}
"""


def _score(buyers: DataFrame, value: str, n: int) -> Column:
    """1 to ``TOP_SCORE`` by how many of the ``n`` buyers have a lower ``value``.

    A score rises wherever the value passes one of the few that divide the
    buyers, in ascending order, into equal parts. These come from positions
    counted slice by slice, so no task sees all buyers.
    """
    places = [-(-part * n // TOP_SCORE) - 1 for part in range(1, TOP_SCORE)]
    placed = number_rows(buyers.select(value, "id"), [value, "id"], name="place")
    limits = {row["place"]: row[value] for row in placed.where(F.col("place").isin(places)).collect()}
    score = F.lit(1)
    for place in places:
        score += (F.col(value) > F.lit(limits[place])).cast("int")
    return score


def customer_scores(shop: Shop) -> DataFrame:
    """Every buyer's last order, orders and spend, each scored 1 to 5 against all buyers; dated orders only."""
    shared_dir(shop.orders.sparkSession)
    prices = shop.products.select(F.col("id").alias("product_id"), "price")
    totals = (
        shop.order_lines.join(prices, "product_id")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.sum(F.col("quantity") * F.col("price")).alias("total"))
    )
    buyers = (
        shop.orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .join(totals, "id", "left")
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("spend"),
        )
        .join(shop.customers.select("id"), "id", "left_semi")
        .checkpoint()
    )
    n = buyers.count()
    values = {"recency_score": "last_order", "frequency_score": "orders", "spend_score": "spend"}
    return buyers.withColumns({name: _score(buyers, value, n) if n else F.lit(1) for name, value in values.items()})


CUSTOMER_SCORES_SQL = """
WITH totals AS (
  SELECT l.order_id, sum(l.quantity * p.price) AS total
  FROM shop_order_lines l JOIN shop_products p ON p.id = l.product_id GROUP BY l.order_id),
buyers AS (
  SELECT o.customer_id AS id, max(o.order_date) AS last_order, count(*) AS orders,
         coalesce(sum(t.total), 0)::BIGINT AS spend
  FROM shop_orders o LEFT JOIN totals t ON t.order_id = o.id
  WHERE o.order_date IS NOT NULL AND o.customer_id IN (SELECT id FROM shop_customers)
  GROUP BY o.customer_id)
SELECT id, last_order, orders, spend,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
"""


def revenue_forecast(shop: Shop) -> DataFrame:
    """Daily revenue expected for the next 28 days, and as it would have been for the last 28.

    A day is expected to bring the mean of all earlier days of its weekday.
    The last 28 days are forecast without being looked at, so their error
    shows what to expect of the next ones. Days without sales count as 0.
    Fewer than 56 days of sales give no forecast. Everything after the sum per
    day is bounded by the calendar.
    """
    shared_dir(shop.orders.sparkSession)
    daily = daily_revenue(shop).where(F.col("date").isNotNull()).checkpoint()
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(
        F.datediff("last", "first") + 1 >= 2 * FORECAST_DAYS
    )
    tested = F.date_sub("last", FORECAST_DAYS - 1)
    series = (
        span.select("last", F.explode(F.sequence("first", "last")).alias("date"))
        .join(daily, "date", "left")
        .withColumn("actual", F.coalesce("day_sum", F.lit(0)))
    )
    means = series.groupBy(F.weekday("date").alias("weekday")).agg(
        F.avg(F.when(F.col("date") < tested, F.col("actual"))).alias("before_test"), F.avg("actual").alias("overall")
    )
    return (
        span.select("last", F.explode(F.sequence(tested, F.date_add("last", FORECAST_DAYS))).alias("date"))
        .withColumn("weekday", F.weekday("date"))
        .join(means, "weekday")
        .join(series.select("date", "actual"), "date", "left")
        .select(
            "date", "actual", F.when(F.col("date") <= F.col("last"), F.col("before_test")).otherwise(F.col("overall")).alias("forecast")
        )
    )


REVENUE_FORECAST_SQL = f"""
WITH daily AS (SELECT * FROM ({DAILY_REVENUE_SQL}) WHERE date IS NOT NULL),
span AS (SELECT min(date) AS first, max(date) AS last FROM daily HAVING max(date) - min(date) + 1 >= 56),
days AS (SELECT unnest(generate_series(first, last + 28, INTERVAL 1 DAY))::DATE AS date, last FROM span),
series AS (
  SELECT date, last, CASE WHEN date <= last THEN coalesce(day_sum, 0) END AS actual FROM days LEFT JOIN daily USING (date))
SELECT d.date, d.actual, (
  SELECT avg(e.actual) FROM series e
  WHERE dayofweek(e.date) = dayofweek(d.date) AND (d.date > d.last OR e.date < d.last - 27)) AS forecast
FROM series d WHERE d.date >= d.last - 27
"""


def daily_order_values(shop: Shop, accuracy: int = SKETCH_SIZE) -> DataFrame:
    """One row per order date: its number of ``orders`` and a sketch of their values, ``values``.

    An order's value is the total price of its lines for existing products, 0
    if it has none. Orders without a date are left out. Sketches of several days
    can be merged, and stay as small as those of one.
    """
    prices = shop.products.select(F.col("id").alias("product_id"), "price")
    totals = (
        shop.order_lines.groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(prices, "product_id")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.sum(F.col("units") * F.col("price")).alias("value"))
    )
    orders = shop.orders.where(F.col("order_date").isNotNull()).select("id", "order_date").join(totals, "id", "left")
    value = F.coalesce("value", F.lit(0)).cast("bigint")
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_bigint(value, accuracy).alias("values")
    )


def order_value_percentiles(summaries: DataFrame, period: Column, name: str = "month") -> DataFrame:
    """Number of orders, ``median`` and ``p95`` of their values per ``period``, an expression over ``date``.

    The share of orders below an estimate is within 0.01 of the share asked for.
    """
    merged = summaries.groupBy(period.alias(name)).agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("values").alias("values")
    )
    shares = {"median": 0.5, "p95": 0.95}
    return merged.select(
        name, "orders", *[F.kll_sketch_get_quantile_bigint("values", F.lit(q)).cast("double").alias(c) for c, q in shares.items()]
    )
