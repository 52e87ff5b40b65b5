"""Job run context: scoped warehouse access and the input series shared by most jobs."""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.findings import ParseResult, build_findings
from suntally.functions import clock
from suntally.functions.numbers import round_half_even
from suntally.functions.text import parse_folder_month
from suntally.operators import metering, replay, telemetry
from suntally.operators.audits import audit_day_length
from suntally.operators.forecasts import (
    DATA_TYPES,
    SITE_DAY_KEY,
    overlay_forecasts,
    scan_forecast,
)
from suntally.operators.joins import align_series, stack, to_wide
from suntally.operators.prices import scan_prices
from suntally.operators.scenarios import scenarios_by_name
from suntally.operators.settlement import settle_hours
from suntally.operators.sites import enrich_sites, tariff_lookup
from suntally.scope import Scope
from suntally.session import checkpoint, concurrently
from suntally.sinks import folders
from suntally.sinks.tables import distinct_values
from suntally.sources import buyer
from suntally.sources.curtailment import ingest_curtailment
from suntally.sources.inbox import filter_by_parent_folder
from suntally.sources.workbooks import decode_workbooks
from suntally.warehouse import Warehouse

# Default current date for jobs that take as_of. It is fixed so that a run never depends on the wall clock.
DEFAULT_AS_OF = date(2024, 4, 4)


class Run(Warehouse):
    """Warehouse access scoped to ``dates``, an inclusive range of local dates, and the selected ``sites``.

    The series are lazy and already filtered to the scope. Hourly series have the key that ``align_series`` expects.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        dates: tuple[date | None, date | None] = (None, None),
        sites: Iterable[str] | DataFrame | None = None,
        run_label: str | None = None,
    ):
        super().__init__(spark, data_dir, out_dir, run_label)
        self.scope = Scope(
            *dates, site_ids=None if sites is None else self._site_ids(sites)
        )

    def sites(self) -> DataFrame:
        return self.table("sites").where(self.scope.plants())

    @cached_property
    def plants_label(self) -> str:
        """Deterministic folder name for the selected sites, independent of how they were specified."""
        if self.scope.site_ids is None:
            return "all_plants"
        n_sites, digest = (
            self.sites()
            .agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64("site_id"))))
            .first()
        )
        return f"{n_sites}_plants_{digest or 0}"

    @cached_property
    def in_own_buckets(self) -> Column:
        """Predicate matching the buckets of a stored table that contain a site in scope."""
        if self.scope.site_ids is None:
            return F.lit(True)
        return F.col("bucket").isin(
            distinct_values(self.with_bucket(self.sites()), "bucket")
        )

    def new_export(self, job: str) -> str:
        """Return the folder for the next export version. Each date range and site selection is versioned separately."""
        versions = (
            int(path.rpartition("/v")[2]) for path in self._export_versions(job)
        )
        return f"{self._scope_folder(job)}/v{max(versions, default=0) + 1:06}"

    def latest_export(self, job: str) -> str | None:
        """Return the folder of the latest export version with a ``_SUCCESS`` marker, or ``None``."""
        newest_first = sorted(self._export_versions(job), reverse=True)
        return next(
            (
                folder
                for folder in newest_first
                if folders.exists(self.spark, f"{folder}/_SUCCESS")
            ),
            None,
        )

    def inbox(self) -> DataFrame:
        return self.input("landed_files")

    def prices(self) -> DataFrame:
        return scan_prices(self.table("price_months").where(self.scope.months()))

    def exchange_rates(self) -> DataFrame:
        return self.table("price_months").select("month_start", "uah_per_eur")

    def metering_months(self, scope: Scope | None = None) -> DataFrame:
        scope = scope or self.scope
        return self.table("metering_months").where(scope.months() & scope.plants())

    def metered(
        self, revision_priority: Sequence[int] = metering.SETTLEMENT_REVISIONS
    ) -> DataFrame:
        return metering.scan_metered(self.metering_months(), revision_priority)

    def metered_with_naive(self) -> DataFrame:
        """Return metered yield with the naive forecast.

        The naive forecast looks back across gaps of any length, so months before the scope are also read.
        """
        return metering.scenario_naive(
            self.metering_months(self.scope.with_history())
        ).where(self.scope.months())

    def forecast(
        self, *kinds: str, scope: Scope | None = None, on: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the input forecasts overlaid with any loaded forecasts.

        Both sources are first filtered by ``kinds``, scope and any dates in ``on`` to avoid processing unrelated loads.
        """
        predicate = F.col("data_type").isin(*(DATA_TYPES[kind] for kind in kinds))
        if on is not None:
            predicate &= F.col("local_date").isin(list(on))
        input_df, *loaded_dfs = (
            df.where(predicate) for df in self._forecast_sources(scope or self.scope)
        )
        return scan_forecast(
            overlay_forecasts(input_df, *loaded_dfs) if loaded_dfs else input_df, *kinds
        )

    def standard_hours(self, *extra_series: DataFrame) -> DataFrame:
        """Align metered yield with the inputs of the four standard scenarios and any ``extra_series``."""
        return align_series(
            self.metered_with_naive(), self.forecast("real", "raw"), *extra_series
        )

    def settled_real(self) -> DataFrame:
        """Compute the hourly imbalance costs of the real forecast."""
        return settle_hours(
            align_series(self.metered(), self.forecast("real")),
            self.prices(),
            scenarios_by_name("real"),
        )

    def tariffs(self) -> DataFrame:
        return tariff_lookup(self.metering_months(), self.table("tariffs"))

    def terms(self, *site_columns: str) -> DataFrame:
        """Return the tariff, site name and ``site_columns`` for each registered site and metered month."""
        return enrich_sites(self.tariffs(), self.sites(), *site_columns)

    def forecast_days(self) -> DataFrame:
        """Return the distinct site-days with a stored forecast. These are the days that replays cover."""
        return stack(
            *(df.select(*SITE_DAY_KEY) for df in self._forecast_sources(self.scope))
        ).distinct()

    def vintages(self) -> DataFrame:
        return self.table("vintages").where(self.scope.plants())

    def loaded_vintages(self) -> DataFrame | None:
        """Return the vintages loaded into the vendor archive, or ``None`` if none have been loaded."""
        has_archive = self.has_stored("vendor_archive")
        return (
            self.store("vendor_archive").read().where(self.scope.plants())
            if has_archive
            else None
        )

    def replay(
        self, *schedules: str, base_load_known_on: Column | None = None
    ) -> DataFrame:
        """Replay the schedules and add base load, by default the value in effect on the first day of each month."""
        base_load_as_of = (
            clock.month_of("local_date")
            if base_load_known_on is None
            else base_load_known_on
        )
        site_days_df = replay.with_base_load(
            self.forecast_days(), self.sites(), base_load_as_of
        )
        selected_schedules = {name: replay.SCHEDULES[name] for name in schedules}
        replayed_df = replay.replay_forecast(
            site_days_df,
            self.vintages(),
            selected_schedules,
            loaded=self.loaded_vintages(),
        )
        return replay.add_base_load(replayed_df)

    def replayed_series(self, column_by_schedule: dict[str, str]) -> DataFrame:
        """Replay the schedules and pivot each to its column in ``column_by_schedule``, rounded to whole kWh."""
        return to_wide(
            self.replay(*column_by_schedule),
            "schedule",
            round_half_even("forecast_kwh"),
            column_by_schedule,
        )

    def curtailment(self, job: str) -> DataFrame:
        """Return curtailed energy, reporting data quality findings in the dispatcher's sheets under ``job``."""
        parsed = ingest_curtailment(self.inbox(), self.table("sites"), keep=checkpoint)
        return self.accept(job, parsed).where(self._in_scope())

    def buyer_series(self, job: str) -> DataFrame:
        """Return the buyer's forecasts with one ``<scenario>_kwh`` column per scenario, reporting corrupt workbooks."""
        files_df = filter_by_parent_folder(self.inbox(), buyer.FOLDER).withColumn(
            "month_start", parse_folder_month("folder")
        )
        workbooks_df = checkpoint(decode_workbooks(files_df.where(self.scope.months())))
        forecast_df = self.accept(
            job, buyer.ingest_buyer_forecast(workbooks_df, self.table("sites"))
        ).where(self._in_scope())
        column_by_scenario = {
            scenario: f"{scenario}_kwh" for scenario in buyer.SCENARIOS
        }
        return to_wide(
            forecast_df, "scenario", F.col("forecast_kwh"), column_by_scenario
        )

    def devices(self, *kinds: str) -> DataFrame:
        devices_df = telemetry.select_devices(self.table("devices"), *kinds)
        return (
            devices_df
            if self.scope.site_ids is None
            else devices_df.join(self.sites(), "w_code", "semi")
        )

    def device_hours(self, *kinds: str, scope: Scope | None = None) -> DataFrame:
        devices_df = self.devices(*kinds)
        samples_df = self.table("telemetry").where(
            (scope or self.scope).instants("time_metric")
        )
        if self.scope.site_ids is not None:
            samples_df = telemetry.push_down_station_filter(samples_df, devices_df)
        return telemetry.device_hourly_mean(
            telemetry.aggregate_samples(
                telemetry.prefilter_by_devices(samples_df, devices_df)
            ),
            devices_df,
        )

    def live_yield(self, *kinds: str, scope: Scope | None = None) -> DataFrame:
        return telemetry.site_live_yield(
            self.device_hours(*kinds, scope=scope), self.sites()
        )

    def concurrently(self, *steps: Callable[[], object]) -> list:
        return concurrently(self.spark, *steps)

    def accept(self, job: str, parsed: ParseResult) -> DataFrame:
        """Report the parser's findings and return the valid rows."""
        self.report(job, parsed.findings)
        return parsed.rows

    def report_day_lengths(
        self, job: str, daily_df: DataFrame, *extra_columns: str
    ) -> None:
        detail_columns = [*extra_columns, "local_date", "n_hours", "expected_hours"]
        self.report(
            job,
            build_findings(
                audit_day_length(daily_df),
                "day without 24 hours",
                *detail_columns,
                subject="site_id",
            ),
        )

    def publish(
        self,
        job: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Column | None = None,
        own_rows: Column | None = None,
        compact: bool = True,
        dense: bool = False,
    ) -> DataFrame:
        """Overwrite the job's results for this scope with ``df`` and return the stored rows.

        ``partitions`` is a predicate for the partitions to overwrite, by default the scope's months. ``own_rows``
        limits the overwrite to matching rows within them, by default the scope's sites. Other rows are preserved.
        """
        table = self.results(job, df.schema, partition_by, compact, dense)
        overwrite_filter = self.scope.months() if partitions is None else partitions
        if (
            own_rows is None
            and self.scope.site_ids is not None
            and "site_id" in df.columns
        ):
            own_rows = self.scope.plants()
        if own_rows is None:
            table.overwrite(df, overwrite_filter)
        else:
            overwrite_filter &= own_rows
            retain_filter = ~F.coalesce(overwrite_filter, F.lit(False))
            table.merge(
                df,
                lambda existing_df, new_df: existing_df.where(
                    retain_filter
                ).unionByName(new_df),
                table.read().where(overwrite_filter),
            )
        return table.read().where(overwrite_filter)

    def _forecast_sources(self, scope: Scope) -> list[DataFrame]:
        """Return the input forecasts followed by any loaded forecasts, each filtered to ``scope``."""
        loaded_dfs = (
            [self.store("forecasts").read().where(scope.months())]
            if self.has_stored("forecasts")
            else []
        )
        return [
            df.where(scope.days() & scope.plants())
            for df in (self.input("forecasts"), *loaded_dfs)
        ]

    def _in_scope(self) -> Column:
        return self.scope.months() & self.scope.plants()

    def _scope_folder(self, job: str) -> str:
        date_range = (
            f"{self.scope.first_date or 'start'}_to_{self.scope.last_date or 'end'}"
        )
        return self.export_folder(f"{job}/{date_range}/{self.plants_label}")

    def _export_versions(self, job: str) -> list[str]:
        paths = folders.children(self.spark, self._scope_folder(job))
        return [path for path in paths if re.search(r"/v\d+$", path)]

    def _site_ids(self, sites: Iterable[str] | DataFrame) -> list[int] | DataFrame:
        if isinstance(sites, DataFrame):
            return checkpoint(sites.select("site_id"))
        names = {sites} if isinstance(sites, str) else set(sites)
        id_by_name = dict(
            self.table("sites")
            .where(F.col("site").isin(*names))
            .select("site", "site_id")
            .collect()
        )
        if unknown_names := names - id_by_name.keys():
            raise ValueError(f"Unknown sites: {', '.join(sorted(unknown_names))}")
        return sorted(id_by_name.values())
