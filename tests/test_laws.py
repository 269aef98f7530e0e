"""Laws of the table changes on generated small tables: cascades leave no orphans, keys are consecutive."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from relata.plans import shop as shop_plans
from relata.sources.tables import ALL_SPECS, Shop

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["Ann Lee", "Bo Kim", "Cy Dunn", None])
player_rows = st.lists(st.tuples(st.integers(0, 6), names, st.booleans()), min_size=1, max_size=12)
character_rows = st.lists(st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 8)),
                                    st.just("sheet")), max_size=12, unique_by=lambda r: r[0])
appearance_rows = st.lists(st.tuples(st.integers(0, 11), st.integers(0, 4), st.booleans()), max_size=20)
attendance_rows = st.lists(st.tuples(st.integers(0, 8), st.integers(0, 4)), max_size=20)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, ALL_SPECS[name].schema)


new_arrivals = st.lists(
    st.tuples(st.integers(100, 115), st.integers(0, 5)), min_size=1, max_size=15
)


def test_a_day_without_revenue_fails_the_change_report(spark):
    # Made-up shop: the only product sold on 2024-01-02 is free, so that day's revenue is 0.
    specs = {n: ALL_SPECS[n] for n in ["shop_product_types", "shop_customers", "shop_products", "shop_orders",
                                       "shop_order_lines"]}
    shop = Shop.from_dict({
        "shop_product_types": spark.createDataFrame([(1, "course")], specs["shop_product_types"].schema),
        "shop_customers": spark.createDataFrame([(1, "Ann", "a@x.org")], specs["shop_customers"].schema),
        "shop_products": spark.createDataFrame([(1, "paid", 1, 10), (2, "free", 1, 0)], specs["shop_products"].schema),
        "shop_orders": spark.createDataFrame([(1, dt.date(2024, 1, 1), 1), (2, dt.date(2024, 1, 2), 1)],
                                             specs["shop_orders"].schema),
        "shop_order_lines": spark.createDataFrame([(1, 1, 2), (2, 2, 1)], specs["shop_order_lines"].schema),
    })
    assert [r["day_sum"] for r in shop_plans.daily_revenue(shop).orderBy("date").collect()] == [20, 0]
    with pytest.raises(Exception, match="zero revenue"):
        shop_plans.daily_revenue_change(shop).collect()
    tolerant = shop_plans.daily_revenue_change(shop, zero_days="null").collect()
    assert [(r["day_sum"], r["difference"], r["percent_dif"]) for r in tolerant] == [(20, 20, 100.0), (0, -20, None)]
