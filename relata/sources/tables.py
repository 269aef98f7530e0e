"""Declared table specs for the club and shop, and typed readers.

A ``TableSpec`` holds a table's schema and its declared rules: primary key,
foreign keys, required columns, text length limits and row checks. The specs
drive loading, validation, cascading deletes and CSV exchange, so the rules
live in one place. Only this metadata is looped over on the driver; table
rows never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BIGINT = T.LongType()
TEXT = T.StringType()
FLAG = T.BooleanType()
DAY = T.DateType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str
    on_delete: str = "cascade"  # "cascade" or "restrict"


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    condition: str  # Spark SQL boolean expression; NULL passes


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    checks: tuple[Check, ...] = ()
    entity: bool = True  # False for bridge tables, whose repeats are data

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def required(self) -> list[str]:
        """Every column that may not be NULL: key parts and declared ones."""
        out = list(self.primary_key)
        out += [c for c in self.not_null if c not in out]
        return out


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CLUB_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec(
            "club_campaigns",
            _schema(("campaign_id", BIGINT), ("campaign_name", TEXT),
                    ("story_book", TEXT), ("is_done", FLAG)),
            primary_key=("campaign_id",),
            not_null=("campaign_name", "story_book", "is_done"),
            max_length=(("campaign_name", 90), ("story_book", 200)),
        ),
        TableSpec(
            "club_players",
            _schema(("player_id", BIGINT), ("full_name", TEXT), ("holiday_player", FLAG)),
            primary_key=("player_id",),
            not_null=("full_name", "holiday_player"),
            max_length=(("full_name", 50),),
        ),
        TableSpec(
            "club_characters",
            _schema(("char_id", BIGINT), ("player_id", BIGINT), ("char_sheet", TEXT)),
            primary_key=("char_id",),
            foreign_keys=(ForeignKey("player_id", "club_players", "player_id"),),
            not_null=("char_sheet",),
            max_length=(("char_sheet", 200),),
        ),
        TableSpec(
            "club_sessions",
            _schema(("session_id", BIGINT), ("campaign_id", BIGINT),
                    ("game_date", DAY), ("session_num", BIGINT)),
            primary_key=("session_id",),
            foreign_keys=(ForeignKey("campaign_id", "club_campaigns", "campaign_id"),),
            not_null=("campaign_id", "game_date", "session_num"),
            checks=(Check("session_num_limit", "session_num", "session_num >= 0"),),
        ),
        TableSpec(
            "character_in_session",
            _schema(("char_id", BIGINT), ("session_id", BIGINT), ("is_npc", FLAG)),
            foreign_keys=(
                ForeignKey("char_id", "club_characters", "char_id"),
                ForeignKey("session_id", "club_sessions", "session_id"),
            ),
            not_null=("char_id", "session_id", "is_npc"),
            entity=False,
        ),
        TableSpec(
            "player_in_session",
            _schema(("player_id", BIGINT), ("session_id", BIGINT)),
            foreign_keys=(
                ForeignKey("player_id", "club_players", "player_id"),
                ForeignKey("session_id", "club_sessions", "session_id"),
            ),
            not_null=("player_id", "session_id"),
            entity=False,
        ),
    )
}

NEW_CHARACTERS = TableSpec(
    "new_characters",
    _schema(("char_id", BIGINT), ("owner_name", TEXT), ("char_sheet", TEXT),
            ("arrived_at", T.TimestampNTZType())),
    entity=False,
)

SHOP_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec(
            "shop_product_types",
            _schema(("id", BIGINT), ("type_name", TEXT)),
            primary_key=("id",),
            max_length=(("type_name", 100),),
        ),
        TableSpec(
            "shop_customers",
            _schema(("id", BIGINT), ("name", TEXT), ("email", TEXT)),
            primary_key=("id",),
            max_length=(("name", 100), ("email", 30)),
        ),
        TableSpec(
            "shop_products",
            _schema(("id", BIGINT), ("name", TEXT), ("type_id", BIGINT), ("price", BIGINT)),
            primary_key=("id",),
            foreign_keys=(ForeignKey("type_id", "shop_product_types", "id", "restrict"),),
            max_length=(("name", 100),),
        ),
        TableSpec(
            "shop_orders",
            _schema(("id", BIGINT), ("order_date", DAY), ("customer_id", BIGINT)),
            primary_key=("id",),
            foreign_keys=(ForeignKey("customer_id", "shop_customers", "id", "restrict"),),
        ),
        TableSpec(
            "shop_order_lines",
            _schema(("product_id", BIGINT), ("order_id", BIGINT), ("quantity", BIGINT)),
            primary_key=("product_id", "order_id"),
            foreign_keys=(
                ForeignKey("product_id", "shop_products", "id", "restrict"),
                ForeignKey("order_id", "shop_orders", "id", "restrict"),
            ),
        ),
    )
}

ALL_SPECS: dict[str, TableSpec] = {**CLUB_SPECS, NEW_CHARACTERS.name: NEW_CHARACTERS, **SHOP_SPECS}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    spec = ALL_SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Club:
    """The club's tables as DataFrames."""

    campaigns: DataFrame
    players: DataFrame
    characters: DataFrame
    sessions: DataFrame
    appearances: DataFrame  # character_in_session
    attendance: DataFrame  # player_in_session
    new_characters: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "club_campaigns": self.campaigns,
            "club_players": self.players,
            "club_characters": self.characters,
            "club_sessions": self.sessions,
            "character_in_session": self.appearances,
            "player_in_session": self.attendance,
        }

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame], new_characters: DataFrame | None = None) -> "Club":
        return cls(
            tables["club_campaigns"], tables["club_players"], tables["club_characters"],
            tables["club_sessions"], tables["character_in_session"], tables["player_in_session"],
            new_characters,
        )


@dataclass
class Shop:
    """The shop's tables as DataFrames."""

    product_types: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shop_product_types": self.product_types,
            "shop_customers": self.customers,
            "shop_products": self.products,
            "shop_orders": self.orders,
            "shop_order_lines": self.order_lines,
        }

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> "Shop":
        return cls(
            tables["shop_product_types"], tables["shop_customers"], tables["shop_products"],
            tables["shop_orders"], tables["shop_order_lines"],
        )


def load_club(spark: SparkSession, folder: str) -> Club:
    """Read the six club tables and the arriving characters from a folder."""
    tables = {name: read_table(spark, folder, name) for name in CLUB_SPECS}
    return Club.from_dict(tables, read_table(spark, folder, NEW_CHARACTERS.name))


def load_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the five shop tables from a folder."""
    return Shop.from_dict({name: read_table(spark, folder, name) for name in SHOP_SPECS})
