"""JSON menus: category → {dish → price} objects parsed into nested maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

MENU_TYPE = MapType(StringType(), MapType(StringType(), StringType()))


def last_key_wins(m: Column) -> Column:
    """The map with repeated keys collapsed, the last value of a key winning.

    ``from_json`` keeps every repeated key of a JSON object; an entry is kept
    only when no later entry has the same key, independent of session settings.
    """
    entries = F.map_entries(m)
    kept = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]))
    return F.when(m.isNull(), F.lit(None)).otherwise(F.map_from_entries(kept))


def parse_menu(text: Column) -> Column:
    """Parse a menu document into ``map<category, map<dish, price text>>``.

    Numbers and strings both become their text (``450`` and ``"450"`` give
    ``450``).  A document that is not an object of objects, or has a null category
    or price, fails the job; a null document gives null.
    Repeated keys keep their last value at both levels.
    """
    # Read as the first of a list that ends in null: text after the menu then breaks the list.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), ArrayType(MENU_TYPE), {"mode": "FAILFAST"})
    raw = F.get(listed, 0)
    gap = F.exists(F.map_values(raw), lambda c: c.isNull() | F.exists(F.map_values(c), lambda p: p.isNull()))
    bad = text.isNotNull() & (raw.isNull() | gap | (F.size(listed) != 2) | F.get(listed, 1).isNotNull())
    outer = last_key_wins(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit("menu is not an object of priced dishes"))
                                 .cast(MENU_TYPE)).otherwise(raw))
    return F.transform_values(outer, lambda _, v: last_key_wins(v))


def price_int(text: Column) -> Column:
    """A menu price as an integer; anything but digits, with spaces around them too, fails the job."""
    return F.when(~text.rlike(r"\A-?[0-9]+\z"), F.raise_error(F.concat(F.lit("not a price: "), text)).cast("int")).otherwise(
        text.cast("int"))
