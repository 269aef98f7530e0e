"""The copy of the club for outsiders."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from relata import jobs
from relata.plans.sharing import ENTITIES, replaced_key
from relata.sources.tables import load_club


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copy_leads_back_to_the_originals_by_the_key_list(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    keys = jobs.shareable_club_copy(spark, folder, "one", f"{scratch}/copy").collect()
    assert sorted(os.listdir(f"{scratch}/copy")) == sorted(f"{t}.parquet" for t in load_club(spark, folder).as_dict())
    old = {(k.entity, k.new_key): k.old_key for k in keys}
    assert len(old) == len(keys)
    uses = dict.fromkeys(old, 0)
    given = load_club(spark, folder).as_dict()
    for table in given:
        copied = spark.read.parquet(f"{scratch}/copy/{table}.parquet")
        columns = [c for c in given[table].columns if c not in ("full_name", "campaign_name", "char_sheet", "story_book")]
        restored = []
        for row in copied.select(columns).collect():
            values = row.asDict()
            for column in set(columns) & set(ENTITIES):
                if values[column] is not None:
                    key = ENTITIES[column], values[column]
                    uses[key] += 1
                    values[column] = old[key]
            restored.append(tuple(values.values()))
        assert rows(restored) == rows(given[table].select(columns).collect())
    assert uses == {(k.entity, k.new_key): k.uses for k in keys}


def test_new_keys_depend_on_the_secret_and_entity_alone(spark):
    keys = spark.createDataFrame([(k,) for k in (0, 1, -1, 2**63 - 1, -(2**63), None)], "k bigint")
    new = [replaced_key(F.col("k"), e, s) for e, s in (("player", "a"), ("player", "a"), ("player", "b"), ("session", "a"))]
    first, again, other_secret, other_entity = zip(*keys.select(*[c.alias(str(i)) for i, c in enumerate(new)]).collect())
    assert first == again and first[-1] is None
    assert len({*first, *other_secret, *other_entity}) == 3 * 5 + 1


def test_new_keys_are_compiled(spark):
    plan = spark.range(1).select(replaced_key(F.col("id"), "player", "one"))._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan
