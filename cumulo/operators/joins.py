"""Joins between facts and dimensions.

Dimension joins are written as plain equi-joins without broadcast hints:
adaptive execution measures each side at run time and broadcasts the city
table only while it is under the broadcast threshold, falling back to a
shuffle join beyond it. Lookups with a fixed small domain (ISO country codes,
at most 1,000 three-digit codes) are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Three-digit numeric country codes bound the country lookups to 1,000 rows.
COUNTRY_CODE_DOMAIN = 1000


def with_city(facts: DataFrame, city: DataFrame, name_as: str = "name") -> DataFrame:
    """Inner-join facts to the city name; readings of unknown cities drop out."""
    return facts.join(city.select("city_id", F.col("name").alias(name_as)), "city_id", "inner")


def of_active_cities(facts: DataFrame, active: DataFrame) -> DataFrame:
    """Facts of the cities listed in ``active`` (a semi-join; no fan-out)."""
    return facts.join(active.select("city_id").distinct(), "city_id", "left_semi")


def bounded_lookup(df: DataFrame) -> DataFrame:
    """Broadcast a lookup whose size is bounded by its key domain.

    Only for country and ISO tables: one row per three-digit code at most.
    """
    return F.broadcast(df)


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row with ``pk``."""
    keys = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(fk).isNotNull())
                 .join(keys, child[fk] == keys["_parent_key"], "left_anti"))
