"""Changes between versions of a table, and estimates from daily summaries, against plain counts."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from relata import jobs
from relata.operators.versions import apply_changes, table_changes
from relata.plans.selling import daily_order_values, order_value_percentiles
from relata.sources.tables import load_shop


def test_changes_lead_from_one_version_to_the_other(spark, scratch):
    rng = random.Random(2)
    values = [(i, n) for i in (1, 2, None) for n in ("Ann", "ann", "Ann ", None)]
    old, new = ([rng.choice(values) for _ in range(n)] + [(9, "often")] * n * 10 for n in (40, 60))
    schema = "id int, name string"
    tables = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    changes = table_changes(*tables)
    want = Counter(new)
    want.subtract(old)
    assert {(r.id, r.name): r.change for r in changes.collect()} == {k: n for k, n in want.items() if n}
    assert Counter(map(tuple, apply_changes(tables[0], changes).collect())) == Counter(new)
    assert table_changes(tables[0], tables[0]).collect() == []
    jobs.record_changes(*tables, out=f"{scratch}/out")
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/out/current").collect())) == Counter(new)


def test_percentiles_of_any_period(spark, data_root):
    shop = load_shop(spark, f"{data_root}/sf0.01")
    lines = shop.order_lines.join(shop.products.select(F.col("id").alias("product_id"), "price"), "product_id")
    totals = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("value"))
    orders = shop.orders.where("order_date IS NOT NULL").join(totals, F.col("id") == F.col("order_id"), "left").select("order_date", "value")
    values = [(r.order_date, r.value or 0) for r in orders.collect()]
    summaries = daily_order_values(shop)
    spring = F.when(F.col("date").between("2021-03-05", "2021-05-20"), F.lit(dt.date(2021, 3, 5)))
    for period, belongs in (
        (F.trunc("date", "month"), lambda day: day.replace(day=1)),
        (spring, lambda day: dt.date(2021, 3, 5) if dt.date(2021, 3, 5) <= day <= dt.date(2021, 5, 20) else None),
    ):
        rows = order_value_percentiles(summaries, period).collect()
        assert {r.month for r in rows} == {belongs(day) for day, _ in values}
        for r in rows:
            some = [v for day, v in values if belongs(day) == r.month]
            assert r.orders == len(some)
            for estimate, share in ((r.median, 0.5), (r.p95, 0.95)):
                assert sum(v < estimate for v in some) <= (share + 0.01) * len(some)
                assert sum(v <= estimate for v in some) >= (share - 0.01) * len(some)
