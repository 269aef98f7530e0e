"""A copy of the club that outsiders may see: other keys, masked text, the same relations.

New keys come from a secret and the old key alone, by a keyed permutation of
all 64-bit integers. No two keys can therefore meet, a key is the same in every
table without joining anything, and nobody can lead it back without the secret.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.masking import mask
from relata.sources.tables import Club

ENTITIES = {"player_id": "player", "char_id": "character", "campaign_id": "campaign", "session_id": "session"}
KEPT_CHARACTERS = {"full_name": 2, "campaign_name": 2, "char_sheet": 10, "story_book": 10}
_ROUNDS = 4
_LOW_HALF = 0xFFFFFFFF


def replaced_key(key: Column, entity: str, secret: str) -> Column:
    """The new key for ``key``: a Feistel network whose rounds hash one half with the secret. NULL stays NULL."""
    left, right = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(_LOW_HALF))
    # Rounds written out become compiled code, which a loop over an array does not.
    for step in range(1, _ROUNDS + 1):
        digest = F.sha2(F.concat_ws(":", F.lit(secret), F.lit(entity), F.lit(str(step)), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.left(digest, F.lit(8)), 16, 10).cast("bigint"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def shareable_tables(club: Club, secret: str) -> dict[str, DataFrame]:
    """All rows and columns of the six tables with new keys and masked text.

    Rows are put in an order that only the secret explains, as the one in which
    they were stored would tell the order of the old keys.
    """
    shared = {}
    for name, table in club.as_dict().items():
        keys = [c for c in table.columns if c in ENTITIES]
        new = {c: replaced_key(F.col(c), ENTITIES[c], secret) for c in keys}
        hidden = {c: mask(c, keep) for c, keep in KEPT_CHARACTERS.items() if c in table.columns}
        shared[name] = table.orderBy(F.xxhash64(F.lit(secret), *keys)).withColumns(new | hidden)
    return shared


def key_list(club: Club, secret: str) -> DataFrame:
    """``entity``, ``old_key``, ``new_key``, ``uses``: for the owner, how to lead the copy back to the originals."""
    found = [
        table.select(F.lit(entity).alias("entity"), F.col(column).alias("old_key"))
        for table in club.as_dict().values()
        for column, entity in ENTITIES.items()
        if column in table.columns
    ]
    new_key = F.coalesce(*[
        F.when(F.col("entity") == entity, replaced_key(F.col("old_key"), entity, secret)) for entity in ENTITIES.values()
    ])
    return (
        reduce(DataFrame.unionAll, found)
        .where(F.col("old_key").isNotNull())
        .groupBy("entity", "old_key")
        .agg(F.count(F.lit(1)).alias("uses"))
        .select("entity", "old_key", new_key.alias("new_key"), "uses")
    )
