"""Streaming jobs that ingest landed files."""

import zlib
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions.text import parse_file_month
from suntally.operators import metering
from suntally.operators.joins import SITE_MONTH_KEY, align_series
from suntally.operators.scenarios import STANDARD_SCENARIOS, scenarios_by_name
from suntally.plans.accounts import update_load_audit
from suntally.plans.loads import (
    apply_meter_files,
    apply_metering_files,
    apply_metering_hub_files,
    apply_price_files,
    apply_tariff_files,
    apply_telemetry_files,
)
from suntally.plans.run import Run
from suntally.plans.settle import BY_MONTH_AND_SCENARIO, daily_statement
from suntally.scope import month_end
from suntally.session import checkpoint
from suntally.sinks import folders
from suntally.sinks.tables import StoredTable, distinct_values
from suntally.sources import folder, meter_files, metering_hub, price_sheets
from suntally.sources.inbox import filter_by_folder
from suntally.streaming.runner import (
    build_file_reader,
    follow,
    on_written_batch,
    read_stream,
)


def drain_inbox(
    spark,
    data_dir,
    out_dir=None,
    *,
    inbox_dir=None,
    csv_delimiter=None,
    every=None,
    files_per_batch=None,
) -> DataFrame:
    """Load meter, telemetry, metering, price and tariff files as they land, and return an audit record per file.

    Files are read from the ``landed_files`` table, or directly from ``inbox_dir``. ``n_rows`` counts the rows a file
    produced and ``n_kept`` those not superseded by another delivery. ``status`` is ``loaded``, ``unused`` if no rows
    are kept, ``rejected`` if the file produced no rows, or ``ignored`` if no loader handles its ``source``.
    """
    run = Run(spark, data_dir, out_dir)

    def load_files(batch_run: Run, files: DataFrame) -> None:
        loaders = (
            apply_meter_files,
            apply_telemetry_files,
            apply_metering_files,
            apply_tariff_files,
        )
        load_prices = partial(apply_price_files, batch_run, files, csv_delimiter)
        batch_run.concurrently(
            load_prices, *(partial(loader, batch_run, files) for loader in loaders)
        )
        update_load_audit(batch_run, files)

    audit_table = run.store("inbox_account")
    _watch_inbox(
        run,
        "inbox",
        load_files,
        audit_table.read,
        F.lit(True),
        inbox_dir,
        every,
        files_per_batch,
    )
    return audit_table.read().select(
        "file_id", "source", "file_name", "status", "n_rows", "n_kept"
    )


def stream_meter_files(
    spark, data_dir, out_dir=None, *, inbox_dir=None, every=None, files_per_batch=None
) -> DataFrame:
    """Load meter files into the fact table as they land, registering placeholder metering points as needed.

    Files are read from the ``landed_files`` table, or directly from ``inbox_dir``.
    """
    run = Run(spark, data_dir, out_dir)
    file_filter = F.col("folder") == meter_files.FOLDER
    read_processed = partial(run.archived, "meter")
    _watch_inbox(
        run,
        "meter_files",
        apply_meter_files,
        read_processed,
        file_filter,
        inbox_dir,
        every,
        files_per_batch,
    )
    return run.store("meter_facts").read().drop("file_id")


def stream_revisions(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Restate the stored daily settlement as metering revisions and price files arrive, however late.

    If ``out_dir`` has no settlement yet, the initial settlement is computed from the original input tables.
    """
    run = Run(spark, data_dir, out_dir)
    baseline_run = Run(spark, data_dir)
    initial_settlement = daily_statement(
        baseline_run.standard_hours(),
        baseline_run.prices(),
        baseline_run.terms("legal_entity"),
        scenarios_by_name(*STANDARD_SCENARIOS),
    )
    results = replace(
        run.results("settle_daily", initial_settlement.schema, BY_MONTH_AND_SCENARIO),
        opening=lambda: initial_settlement,
    )

    def apply_revisions(batch_run: Run, batch: DataFrame, _batch_no: int) -> None:
        batch_run.concurrently(
            lambda: apply_price_files(batch_run, batch),
            lambda: apply_metering_hub_files(batch_run, batch),
        )
        _restate_settlement(
            batch_run, results, checkpoint(_find_affected_months(batch_run, batch))
        )

    inbox = read_stream(run, "landed_files", files_per_batch).drop("body")
    follow(
        run,
        "revisions",
        filter_by_folder(
            inbox, *price_sheets.FOLDERS, *metering_hub.REVISION_BY_FOLDER
        ),
        apply_revisions,
        every,
    )
    return results.read().drop("month_start")


def _watch_inbox(
    run: Run,
    job_name: str,
    load_files: Callable[[Run, DataFrame], None],
    read_processed: Callable[[], DataFrame],
    file_filter: Column,
    inbox_dir: str | None,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Stream the files matching ``file_filter`` from the inbox table or a folder to ``load_files``.

    Spark's file source reads each path only once and skips empty files, so a folder is also scanned for empty files and
    files redelivered under the same name. The scan excludes the already processed files listed by ``read_processed``.
    """
    process_batch = on_written_batch(
        lambda batch_run, files, _batch_no: load_files(batch_run, files)
    )
    if inbox_dir is None:
        follow(
            run,
            job_name,
            read_stream(run, "landed_files", files_per_batch).where(file_filter),
            process_batch,
            every,
        )
        return
    spark = run.spark
    root = folders.qualify_path(run.spark, str(inbox_dir))

    def load_missed_files() -> None:
        redelivered = folder.filter_new_files(
            folder.list_files(spark, root).where(file_filter), read_processed()
        )
        missed = redelivered.unionByName(
            folder.list_empty_files(spark, root)
            .where(file_filter)
            .join(read_processed(), "file_id", "anti")
        )
        if not missed.isEmpty():
            process_batch(
                Run(spark, run.data_dir, run.out_dir), folder.to_landed_files(missed), 0
            )

    files = folder.stream_files(
        spark, build_file_reader(run, files_per_batch), root
    ).where(file_filter)
    follow(
        run,
        f"{job_name}_{zlib.crc32(root.encode()):08x}",
        folder.to_landed_files(files),
        process_batch,
        every,
        chore=load_missed_files,
    )


def _find_affected_months(run: Run, files: DataFrame) -> DataFrame:
    """Return the site-months whose settlement may be affected by these files.

    The updated store records each revision's source file, so a replayed batch finds the same months.
    """
    months = run.table("metering_months")
    stored_months = run.store("metering_months").read()
    source_file_ids = F.array(
        *(
            f"hub_v{revision}.delivery.file_id"
            for revision in metering.SETTLEMENT_REVISIONS
        )
    )
    revised = stored_months.select(
        *SITE_MONTH_KEY, F.explode(source_file_ids).alias("file_id")
    ).join(files, "file_id", "semi")
    repriced = filter_by_folder(files, *price_sheets.FOLDERS).select(
        parse_file_month("file_name").alias("month_start")
    )
    repriced = repriced.join(
        run.input("price_months").where("completed"), "month_start", "anti"
    )
    return (
        metering.with_dependent_months(
            revised.select(*SITE_MONTH_KEY).distinct(), months
        )
        .unionByName(
            months.join(repriced, "month_start", "semi").select(*SITE_MONTH_KEY)
        )
        .distinct()
    )


def _restate_settlement(
    run: Run, results: StoredTable, affected_months: DataFrame
) -> None:
    months = distinct_values(affected_months, "month_start")
    if not months:
        return
    run = Run(
        run.spark, run.data_dir, run.out_dir, (min(months), month_end(max(months)))
    )
    history = run.metering_months(run.scope.with_history()).join(
        affected_months, "site_id", "semi"
    )
    series = (metering.scenario_naive(history), run.forecast("real", "raw"))
    hourly = align_series(
        *(df.join(affected_months, SITE_MONTH_KEY, "semi") for df in series)
    )
    daily = daily_statement(
        hourly,
        run.prices(),
        run.terms("legal_entity"),
        scenarios_by_name(*STANDARD_SCENARIOS),
    )
    results.replace(daily, affected_months, SITE_MONTH_KEY)
