"""Site reference data lookups: attributes, feed-in tariffs and base loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions.text import parse_coordinates
from suntally.operators.joins import SITE_MONTH_KEY, stack, interval_join

KOPECKS_PER_UAH = 100
SITE_ATTRIBUTES = [
    "latitude",
    "longitude",
    "region",
    "cluster_no",
    "capacity_dc",
    "grid_capacity",
]


def enrich_sites(df: DataFrame, sites_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Join the site name and any extra columns. Rows with no match in ``sites_df`` are dropped."""
    return df.join(sites_df.select("site_id", "site", *extra_cols), "site_id")


def with_site_attributes(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the site name and ``SITE_ATTRIBUTES`` as shown on dashboards.

    Grid capacity comes from the warehouse dimension. Null cluster numbers and capacities default to 0.
    """
    latitude, longitude = parse_coordinates("coordinates")
    attributes_df = sites_df.withColumns(
        {
            "latitude": latitude,
            "longitude": longitude,
            "grid_capacity": F.col("dim_grid_capacity"),
        }
    ).fillna(0, ["cluster_no", "capacity_dc", "grid_capacity"])
    return enrich_sites(df, attributes_df, *SITE_ATTRIBUTES)


def tariff_lookup(site_months_df: DataFrame, tariffs_df: DataFrame) -> DataFrame:
    """Return each site's tariff in UAH/kWh as of the first day of each month, or null if none applies."""
    entries_df = tariffs_df.withColumn("entry_order", entry_order(tariffs_df))
    joined_df = interval_join(
        site_months_df.select(*SITE_MONTH_KEY),
        entries_df,
        ["site_id"],
        "month_start",
        tie_break="entry_order",
    )
    tariff_uah = (F.col("tariff_kop") / KOPECKS_PER_UAH).cast("decimal(14,4)")
    return joined_df.select(
        *SITE_MONTH_KEY, "tariff_id", tariff_uah.alias("tariff_uah")
    )


def entry_order(tariffs_df: DataFrame) -> Column:
    """Return the insertion-order sort key for tariffs, derived from ``tariff_id`` if ``entry_order`` is absent."""
    return (
        F.col("entry_order")
        if "entry_order" in tariffs_df.columns
        else F.array("tariff_id", F.lit(0))
    )


def overlay_tariffs(given: DataFrame, loaded: DataFrame) -> DataFrame:
    """Union the input (``given``) and ``loaded`` tariffs, offsetting loaded IDs by the current maximum input ID.

    IDs never collide, but loaded IDs shift as the input grows. ``entry_order`` preserves the true insertion order:
    a loaded row sorts after the ID that was the maximum at load time.
    """
    max_input_id = given.agg(F.coalesce(F.max("tariff_id"), F.lit(0))).scalar()
    return stack(
        given.withColumn("entry_order", entry_order(given)),
        loaded.withColumns(
            {
                "tariff_id": max_input_id + F.col("number"),
                "entry_order": F.array("follows_id", "number"),
            }
        ),
    ).select(*given.columns, "file_id", "entry_order")


def asof_base_load(as_of_date: Column, month: Column) -> Column:
    """Return the site's consumption per idle hour in a calendar month.

    Uses the latest ``base_loads`` entry on or before ``as_of_date``, defaulting to 0.
    """

    def to_candidate(entry: Column, index: Column) -> Column:
        update_date = entry["update_date"]
        load_kwh = F.get(entry["loads_kwh"], month - 1)
        return F.when(
            update_date <= as_of_date,
            F.struct(update_date, index.alias("position"), load_kwh.alias("kwh")),
        )

    return F.coalesce(
        F.array_max(F.transform("base_loads", to_candidate))["kwh"], F.lit(0)
    )
