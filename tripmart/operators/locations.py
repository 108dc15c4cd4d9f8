"""The location dimension, built from the zone lookup plus members inferred from trips."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import derive_columns, aliased_columns, is_in
from tripmart.operators.ranking import with_ordinal

# Airport service zones, and the zone ids for "unknown" and "outside the city".
AIRPORT_SERVICE_ZONES = ("Airports", "EWR")
NON_PLACE_IDS = (264, 265)


def dim_location(
    zones: DataFrame, airport_zones: Iterable[str] = AIRPORT_SERVICE_ZONES
) -> DataFrame:
    """Build one dimension row per zone, with service zone flags. Names are left unchanged."""

    def in_service_zones(service_zones: Iterable[str]) -> str:
        return f"coalesce({is_in('service_zone', service_zones)}, false)"

    return zones.select(
        *aliased_columns(
            location_key="location_id",
            zone_name="zone_name",
            borough="borough",
            service_zone="service_zone",
            is_airport=in_service_zones(airport_zones),
            is_boro_zone=in_service_zones(["Boro Zone"]),
            is_yellow_zone=in_service_zones(["Yellow Zone"]),
            is_downtown="false",
            is_tourist_area="false",
            latitude="double(NULL)",
            longitude="double(NULL)",
        )
    )


def used_location_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct positive ``location_id`` values across ``columns`` in a single scan."""
    ids = df.select(F.explode(F.array(*columns)).alias("location_id"))
    return ids.filter("location_id > 0").distinct()


def placeholder_zones(ids: DataFrame) -> DataFrame:
    """Build placeholder zone lookup rows for ids with no known attributes."""
    return derive_columns(
        ids,
        zone_name="concat('Zone ', string(location_id))",
        borough="'Unknown'",
        service_zone="string(NULL)",
    )


def missing_locations(locations: DataFrame, ids: DataFrame) -> DataFrame:
    """Build placeholder members for ``ids`` not in the dimension, excluding ``NON_PLACE_IDS``."""
    place_ids = ids.filter(f"NOT {is_in('location_id', NON_PLACE_IDS)}")
    missing_ids = place_ids.join(
        locations, F.expr("location_id = location_key"), "left_anti"
    )
    return dim_location(placeholder_zones(missing_ids))


def new_registry_members(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Return unregistered ``zones`` with surrogate keys after the current maximum, in id order."""
    max_key = registry.agg(F.expr("greatest(max(location_key), 0)")).scalar()
    new_zones = with_ordinal(
        zones.join(registry, "location_id", "left_anti"), [], "location_id"
    )
    return new_zones.select(
        (max_key + F.col("ordinal")).alias("location_key"),
        "location_id",
        "zone_name",
        "borough",
    )


def with_county_names(locations: DataFrame, counties: DataFrame) -> DataFrame:
    """Replace each borough found in ``counties`` with its county; mappings are not transitive."""
    joined = locations.join(counties.select("borough", "county"), "borough", "left")
    return derive_columns(joined, borough="coalesce(county, borough)").select(
        locations.columns
    )


def with_zone_updates(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Upsert ``zones`` into the dimension, updating names and service zones.

    Attributes not in the zone lookup, such as manually entered coordinates, are preserved.
    """
    preserved_cols = ("is_downtown", "is_tourist_area", "latitude", "longitude")
    combined = derive_columns(locations, is_update="false").unionByName(
        derive_columns(dim_location(zones), is_update="true")
    )
    agg_exprs = {
        name: f"{'min_by' if name in preserved_cols else 'max_by'}({name}, is_update)"
        for name in locations.columns
        if name != "location_key"
    }
    return combined.groupBy("location_key").agg(*aliased_columns(**agg_exprs))
