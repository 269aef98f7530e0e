"""Typed table readers, CSV exchange and catalog publishing."""

from relata.sources.tables import (
    ALL_SPECS,
    CLUB_SPECS,
    NEW_CHARACTERS,
    SHOP_SPECS,
    Club,
    Shop,
    TableSpec,
    load_club,
    load_shop,
    read_table,
)

__all__ = [
    "ALL_SPECS", "CLUB_SPECS", "NEW_CHARACTERS", "SHOP_SPECS", "Club", "Shop",
    "TableSpec", "load_club", "load_shop", "read_table",
]
