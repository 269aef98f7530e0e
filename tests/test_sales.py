"""The sales table and its reports on rows with every fault."""

import datetime as dt

from relata import jobs
from relata.operators.profile import column_profile
from relata.plans import sales
from relata.sources.tables import SHOP_SPECS, Shop

DAY = dt.date(2024, 1, 31)


def shop_of(spark, **tables):
    return Shop.from_dict({n: spark.createDataFrame(tables.get(n, []), s.schema) for n, s in SHOP_SPECS.items()})


def small_shop(spark):
    lines = [(1, 1, 2), (1, 1, 2), (2, 1, 3), (2, 1, None), (9, 1, 1), (1, 9, 1), (9, 9, 1), (3, 2, None), (3, 1, 4), (3, 1, 5)]
    return shop_of(
        spark,
        shop_product_types=[(1, "a")],
        shop_customers=[(1, "x", None)],
        shop_products=[(1, "p", 1, 10), (2, "q", 1, 10), (3, "r", 7, None)],
        shop_orders=[(1, DAY, 1), (2, None, 8)],
        shop_order_lines=lines,
    )


def test_lines_are_sold_or_rejected(spark):
    shop = small_shop(spark)
    assert sorted(map(tuple, sales.sales_facts(shop).collect())) == [(1, 1, DAY, 1, 1, 2, 10, 20), (2, 3, None, None, None, None, None, None)]
    assert sorted(map(tuple, sales.rejected_lines(shop).collect()), key=repr) == [
        (1, 2, 3, "key_conflict"), (1, 2, None, "key_conflict"), (1, 3, 4, "key_conflict"), (1, 3, 5, "key_conflict"),
        (1, 9, 1, "unknown_product"), (9, 1, 1, "unknown_order"), (9, 9, 1, "unknown_product"),
    ]


def test_both_tables_are_written(spark, scratch, data_root):
    folder = f"{data_root}/odd"
    facts = jobs.sales_facts(spark, folder, f"{scratch}/sales")
    rejected = spark.read.parquet(f"{scratch}/sales/rejected_lines")
    lines = spark.read.parquet(f"{folder}/shop_order_lines.parquet").select("order_id", "product_id", "quantity").distinct()
    assert facts.count() + rejected.count() == lines.count()


def test_missing_keys_are_no_subtotals(spark):
    rows = map(tuple, sales.revenue_subtotals(sales.sales_facts(small_shop(spark))).collect())
    month = DAY.replace(day=1)
    assert sorted(rows, key=repr) == sorted([
        ("type_id,product_id,month", 1, 1, month, 2, 20), ("type_id,product_id,month", None, 3, None, None, None),
        ("type_id,product_id", 1, 1, None, 2, 20), ("type_id,product_id", None, 3, None, None, None),
        ("type_id,month", 1, None, month, 2, 20), ("type_id,month", None, None, None, None, None),
        ("type_id", 1, None, None, 2, 20), ("type_id", None, None, None, None, None),
        ("month", None, None, month, 2, 20), ("month", None, None, None, None, None), ("all", None, None, None, 2, 20),
    ], key=repr)


def test_cohorts_fill_quiet_months(spark):
    orders = [(1, DAY, 1), (2, DAY, 1), (3, DAY, 2), (4, dt.date(2024, 4, 1), 2), (5, dt.date(2024, 6, 1), 7), (6, None, 1)]
    shop = shop_of(spark, shop_customers=[(1, "x", None), (2, "y", None)], shop_orders=orders)
    got = sorted(map(tuple, sales.customer_cohorts(shop).collect()))
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, m, 1), 2, n) for m, n in ((2, 0), (3, 0), (4, 1))]


def test_empty_shop_and_profile(spark):
    shop = shop_of(spark)
    assert sales.sales_facts(shop).count() == sales.customer_cohorts(shop).count() == 0
    table = spark.createDataFrame([("", 10), ("é😀", 9), (None, 9)], "`a.b` string, n int")
    assert [tuple(r) for r in column_profile(table, "t").collect()] == [
        ("t", "a.b", 1, 2, "", "é😀", 2), ("t", "n", 0, 2, "9", "10", None),
    ]
    assert column_profile(table.limit(0), "t").where("nulls = 0 and lowest is null").count() == 2
