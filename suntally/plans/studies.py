"""Studies of imbalance cost drivers and what-if analyses of ways to reduce the cost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import convert_currency
from suntally.operators import (
    calibration,
    corrections,
    metering,
    netting,
    portfolios,
    prices,
    settlement,
    studies,
)
from suntally.operators.archive import (
    accuracy_by_lead,
    read_archived_values,
    merge_vintage_logs,
)
from suntally.operators.joins import align_series, to_long
from suntally.operators.replay import SCHEDULES
from suntally.operators.scenarios import STANDARD_SCENARIOS, scenarios_by_name
from suntally.operators.settlement import ACCURACY_METRICS, align_actual_forecast
from suntally.operators.sites import enrich_sites
from suntally.plans.run import DEFAULT_AS_OF, Run
from suntally.scope import period_bounds
from suntally.sources import buyer
from suntally.sources.portfolio_lists import ingest_portfolio_members
from suntally.sources.schemas import REVISIONS

DEFAULT_TRAIN_BEFORE = date(2024, 3, 25)


def accuracy_daily(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute daily accuracy of the four standard forecasts and revenue in euros, including hours without prices."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    daily_df = settlement.accuracy_daily(
        align_actual_forecast(
            run.standard_hours(), scenarios_by_name(*STANDARD_SCENARIOS)
        )
    )
    tariff_eur = convert_currency(F.col("tariff_uah"), F.col("uah_per_eur"))
    return settlement.with_revenue(
        daily_df, run.terms().join(run.exchange_rates(), "month_start", "left")
    ).select(
        "site_id",
        "scenario",
        "local_date",
        "site",
        metering.yield_version(),
        tariff_eur.alias("tariff_eur"),
        (F.col("yield_kwh") * tariff_eur).alias("revenue_eur"),
        *ACCURACY_METRICS,
    )


def buyer_forecast_accuracy(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute daily accuracy of the buyer's recorded forecast and count hours that differ from the submitted one."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    hourly_df = align_series(
        run.metered(), run.forecast("real"), run.buyer_series("buyer_forecast_accuracy")
    )
    actual_forecast_df = align_actual_forecast(
        hourly_df, scenarios_by_name(*buyer.SCENARIOS)
    )
    differing_hours = F.count_if(
        ~F.col("forecast_kwh").eqNullSafe(F.col("real_kwh"))
    ).alias("differing_hours")
    return (
        settlement.accuracy_daily(actual_forecast_df, differing_hours)
        .withColumns(
            {
                name: F.col(name).cast("decimal(18,3)")
                for name in settlement.FORECAST_ENERGY_COLUMNS
            }
        )
        .select(
            "site_id", "scenario", "local_date", *ACCURACY_METRICS, "differing_hours"
        )
    )


def vendor_accuracy_by_lead(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute forecast error per vendor and site by lead time (hours from issue time to the forecast hour).

    Includes superseded vintages. ``year`` and ``month`` filter on issue time, not on the forecast hour.
    """
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    issue_filter = run.scope.instants("issued_utc")
    vintages_df = run.vintages()
    loaded_df = run.loaded_vintages()
    vintage_log_df = merge_vintage_logs(vintages_df, loaded_df).where(issue_filter)
    metered_df = metering.scan_metered(
        run.metering_months(run.scope.between(run.scope.first_date, None))
    )
    return accuracy_by_lead(
        vintage_log_df,
        read_archived_values(vintages_df, loaded_df, vintage_log_df, issue_filter),
        metered_df,
    )


def error_quantiles(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Estimate median and tail quantiles of hourly error per region, month and scenario using mergeable sketches."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    hourly_df = enrich_sites(run.standard_hours(), run.sites(), "region")
    return studies.error_quantiles(
        align_actual_forecast(hourly_df, scenarios_by_name(*STANDARD_SCENARIOS))
    )


def best_scaling_factor(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Find the raw forecast scaling factor, from 0.3 to 1.3, with the lowest imbalance cost per site and month."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return studies.best_scaling_factor(
        align_series(run.metered(), run.forecast("raw")), run.prices()
    )


def update_schedule_value(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute the savings from more frequent updates against a single day-ahead forecast.

    Only hours covered by all six schedules are compared.
    """
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    column_by_schedule = {schedule: f"{schedule}_kwh" for schedule in SCHEDULES}
    hourly_df = align_series(
        run.metered(), run.replayed_series(column_by_schedule)
    ).dropna(subset=list(column_by_schedule.values()))
    return studies.update_schedule_value(
        settlement.settle_hours(hourly_df, run.prices(), scenarios_by_name(*SCHEDULES)),
        "1dah",
    )


def revision_impact(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute how each metering revision changes a site's monthly yield and imbalance cost."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    hourly_df = align_series(
        metering.yield_per_revision(run.metering_months()), run.forecast("real")
    )
    revisions_df = to_long(
        hourly_df,
        "revision",
        "yield_kwh",
        {revision: F.col(f"yield_v{revision}") for revision in REVISIONS},
    )
    return studies.revision_impact(
        settlement.settle_hours(revisions_df, run.prices(), scenarios_by_name("real"))
    )


def netting_benefit(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute each owner's monthly savings from settling its sites as one group instead of individually."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    owners_df = enrich_sites(
        run.metering_months().select("site_id", "month_start"),
        run.sites(),
        "legal_entity",
    )
    return netting.netting_benefit(run.settled_real(), run.prices(), owners_df)


def list_corrections(
    spark, data_dir, out_dir=None, *, as_of: date = DEFAULT_AS_OF, sites=None
) -> DataFrame:
    """List the valid corrections on or after ``as_of``, with their site names."""
    run = Run(spark, data_dir, out_dir, sites=sites)
    corrections_df = enrich_sites(
        corrections.list_corrections(_correction_windows(run), F.lit(as_of)),
        run.sites(),
    )
    detail_columns = [
        "correction_type",
        "factor",
        "level_kw",
        "correction_date",
        "from_utc",
        "to_utc",
    ]
    return corrections_df.select(
        "correction_id", "site_id", "site", *detail_columns, "on_date"
    )


def correction_benefit(spark, data_dir, out_dir=None, *, sites=None) -> DataFrame:
    """Compare the imbalance costs of the real and raw forecasts within each valid correction's window."""
    run = Run(spark, data_dir, out_dir, sites=sites)
    hourly_df = align_series(run.metered(), run.forecast("real", "raw")).dropna(
        subset=["real_kwh", "raw_kwh"]
    )
    windows_df = _correction_windows(run).where(F.col("is_valid") & run.scope.plants())
    return corrections.correction_benefit(
        windows_df,
        settlement.settle_hours(
            hourly_df, run.prices(), scenarios_by_name("real", "raw")
        ),
    )


def resolve_portfolios(spark, data_dir, out_dir=None, *, portfolio=None) -> DataFrame:
    """Resolve the member sites of all portfolios, or only ``portfolio``, handling arbitrary nesting and cycles."""
    membership_df = _resolve_membership(Run(spark, data_dir, out_dir))
    return (
        membership_df
        if portfolio is None
        else membership_df.where(F.col("portfolio") == portfolio)
    )


def portfolio_costs(
    spark, data_dir, out_dir=None, *, year=None, month=None
) -> DataFrame:
    """Aggregate monthly yield, revenue and the real forecast's imbalance cost by portfolio."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month))
    site_months_df = settlement.with_revenue(
        settlement.period_totals(run.settled_real()), run.tariffs()
    )
    return portfolios.portfolio_costs(site_months_df, _resolve_membership(run))


def price_spreads(spark, data_dir, out_dir=None, *, year=None, month=None) -> DataFrame:
    """Compute the cost per MWh of surplus or shortage for each daytime hour."""
    return prices.price_spreads(
        Run(spark, data_dir, out_dir, period_bounds(year, month)).prices()
    )


def price_correlation(
    spark, data_dir, out_dir=None, *, year=None, month=None
) -> DataFrame:
    """Compute the correlation between imbalance and day-ahead prices, per month and overall."""
    return prices.price_correlation(
        Run(spark, data_dir, out_dir, period_bounds(year, month)).prices()
    )


def learn_forecast_correction(
    spark,
    data_dir,
    out_dir=None,
    *,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    sites=None,
) -> DataFrame:
    """Fit a raw forecast correction model on dates before ``train_before`` and apply it to the remaining dates.

    Stores the model, the predictions and per-site scores comparing the model's error with the raw forecast's.
    """
    run = Run(spark, data_dir, out_dir, sites=sites)
    actual_forecast_df = (
        align_series(run.metered(), run.forecast("raw"))
        .select("site_id", "ts_utc", "raw_kwh", "yield_kwh")
        .dropna()
    )
    is_training = F.col("ts_utc") < clock.make_local_timestamp(F.lit(train_before))

    def publish_artifact(name: str, df: DataFrame) -> DataFrame:
        artifact_df = df.withColumn("train_before", F.lit(train_before))
        partition_filter = F.col("train_before") == train_before
        published_df = run.publish(
            f"learn_forecast_correction/{name}",
            artifact_df,
            ["train_before"],
            partition_filter,
            compact=False,
        )
        return published_df.drop("train_before")

    model_df = publish_artifact(
        "model", calibration.fit_correction(actual_forecast_df.where(is_training))
    )
    predictions_df = publish_artifact(
        "predictions",
        calibration.apply_correction(actual_forecast_df.where(~is_training), model_df),
    )
    publish_artifact("scores", calibration.score_correction(predictions_df))
    return predictions_df


def _resolve_membership(run: Run) -> DataFrame:
    return portfolios.resolve_portfolios(
        ingest_portfolio_members(run.inbox()), run.sites()
    )


def _correction_windows(run: Run) -> DataFrame:
    """Return the correction windows with the current requests upserted, without persisting the changes."""
    requests_df = run.input("correction_requests")
    sites_df = run.table("sites")
    if not run.has_stored("corrections"):
        return corrections.assign_correction_ids(
            corrections.expand_corrections(requests_df, sites_df).rows
        )
    existing_df = run.store("corrections").read()
    changes_df = corrections.detect_correction_changes(
        existing_df, requests_df, sites_df
    ).rows
    return existing_df.join(changes_df, "correction_id", "anti").unionByName(changes_df)
