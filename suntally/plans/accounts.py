"""Inbox load audit: how many rows each delivered file produced, and how many are still retained in the stores.

A new file can supersede rows from earlier files, but only in the store partitions it has rows for: its days, months or
polled day. The archives record which files contributed to those partitions, and only those files are recounted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import stack
from suntally.operators.telemetry import overlay_telemetry
from suntally.plans.run import Run
from suntally.session import checkpoint
from suntally.sources import (
    meter_files,
    metering_csv,
    metering_hub,
    price_sheets,
    tariff_sheets,
    telemetry_json,
)
from suntally.sources.inbox import drop_content
from suntally.sources.schemas import DIRECTIONS, REVISIONS

LOADED_SOURCES = (
    *(
        source.FOLDER
        for source in (
            meter_files,
            telemetry_json,
            metering_csv,
            metering_hub,
            tariff_sheets,
        )
    ),
    *price_sheets.FOLDERS,
)

# Files from loads that write to the same store can supersede each other's rows.
STORE_BY_LOAD = {
    "meter": "meter_facts",
    "telemetry": "telemetry",
    "metering_csv": "metering_months",
    "metering_hub": "metering_months",
    "prices": "price_months",
    "price_csv": "price_months",
    "tariffs": "tariffs",
}


def update_load_audit(run: Run, files_df: DataFrame) -> None:
    """Upsert audit records for processed files, and update the records of files whose rows they superseded."""
    affected_df = checkpoint(_find_files_sharing_partitions(run, files_df))
    store_partitions = (
        affected_df.select("store", F.explode("parts"))
        .groupBy("store")
        .agg(F.collect_set("col"))
        .collect()
    )
    retained_count_dfs = [
        _RETAINED_ROW_COUNTERS[store](run, partition_ids)
        for store, partition_ids in store_partitions
    ]
    metadata_aggs = (
        F.max(name).alias(name) for name in ("folder", "file_name", "modified_utc")
    )
    count_aggs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_kept")
    )
    file_stats_df = stack(
        drop_content(files_df),
        affected_df.withColumn("n_kept", F.lit(0)),
        *retained_count_dfs,
    )
    audit_df = (
        file_stats_df.groupBy("file_id")
        .agg(*metadata_aggs, *count_aggs)
        .where(F.isnotnull("folder"))
    )

    source = F.substring_index("folder", "/", 1)
    status = (
        F.when(~source.isin(*LOADED_SOURCES), "ignored")
        .when(F.col("n_rows") == 0, "rejected")
        .when(F.col("n_kept") == 0, "unused")
        .otherwise("loaded")
    )
    audit_df = audit_df.withColumns(
        {"source": source, "status": status, "utc_date": clock.utc_date("modified_utc")}
    )
    run.store("inbox_account").upsert(audit_df, ["file_id"])


def _find_files_sharing_partitions(run: Run, files_df: DataFrame) -> DataFrame:
    """Return archived files that share a store partition with any file in ``files_df``. Partition IDs are yyyymmdd."""
    archived_df = stack(
        *(
            run.archived(load, beside=files_df).withColumn("store", F.lit(store))
            for load, store in STORE_BY_LOAD.items()
        )
    )
    polled_days = F.when(
        F.col("store") == "telemetry", F.array(telemetry_json.polled_day("file_name"))
    )
    archived_df = archived_df.where("n_rows > 0").withColumn(
        "parts", polled_days.otherwise(F.transform("days", clock.date_id))
    )
    file_partitions_df = archived_df.withColumn("part", F.explode("parts"))
    affected_partitions_df = (
        file_partitions_df.join(files_df, "file_id", "semi")
        .select("store", "part")
        .distinct()
    )
    return file_partitions_df.join(
        affected_partitions_df, ["store", "part"], "semi"
    ).dropDuplicates(["file_id"])


def _count_retained_readings(run: Run, days: list[int]) -> DataFrame:
    return _count_rows_per_file(run.store("meter_facts").read(date_id=days))


def _count_retained_samples(run: Run, days: list[int]) -> DataFrame:
    polls_df = run.store("telemetry").read(polled_day=days)
    return _count_rows_per_file(
        overlay_telemetry(run.input("telemetry"), polls_df).where(
            F.isnotnull("file_id")
        )
    )


def _count_retained_metering(run: Run, months: list[int]) -> DataFrame:
    """Count the metering hours retained from each file.

    A CSV's hours count as long as one of its revisions has both directions and is not superseded by hub data.
    A hub row counts once across all sites that share its ``zv_code``.
    """
    stored_df = run.store("metering_months").read().where(_in_months(months))

    def is_csv_effective(revision: int) -> Column:
        min_length = F.least(
            *(F.array_size(f"csv.{direction}_v{revision}") for direction in DIRECTIONS)
        )
        return (min_length > 0) & F.isnull(f"hub_v{revision}")

    csv_df = stored_df.where(F.greatest(*map(is_csv_effective, REVISIONS))).select(
        _delivery_hour_count("csv", "timestamps_utc").alias("of")
    )
    hub_counts = F.explode(
        F.array(
            *(
                _delivery_hour_count(f"hub_v{revision}", "hours")
                for revision in REVISIONS
            )
        )
    ).alias("of")
    hub_df = stored_df.select("site_id", "month_start", hub_counts).where(
        F.isnotnull("of.file_id")
    )
    deduped_hub_df = (
        hub_df.join(run.table("sites"), "site_id")
        .select("zv_code", "month_start", "of")
        .distinct()
    )
    return stack(csv_df, deduped_hub_df).select("of.*")


def _count_retained_prices(run: Run, months: list[int]) -> DataFrame:
    loaded_df = run.store("price_months").read().where(_in_months(months))
    retained_df = loaded_df.join(
        run.input("price_months").where("completed"), "month_start", "anti"
    )
    return retained_df.select(
        F.explode("file_ids").alias("file_id"), F.size("timestamps_utc").alias("n_kept")
    )


def _count_retained_tariffs(run: Run, quarters: list[int]) -> DataFrame:
    return _count_rows_per_file(
        run.store("tariffs").read().where(_in_months(quarters, "valid_from"))
    )


def _delivery_hour_count(delivery_col: str, hours_field: str) -> Column:
    return F.struct(
        f"{delivery_col}.delivery.file_id",
        F.array_size(f"{delivery_col}.{hours_field}").alias("n_kept"),
    )


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy("file_id").agg(F.count("*").alias("n_kept"))


def _in_months(months: list[int], date_col: str = "month_start") -> Column:
    return F.col(date_col).isin(
        [datetime.strptime(f"{month:08}", "%Y%m%d").date() for month in months]
    )


_RETAINED_ROW_COUNTERS = {
    "meter_facts": _count_retained_readings,
    "telemetry": _count_retained_samples,
    "metering_months": _count_retained_metering,
    "price_months": _count_retained_prices,
    "tariffs": _count_retained_tariffs,
}
