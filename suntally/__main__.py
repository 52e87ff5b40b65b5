"""Run a job from the command line: ``python -m suntally settle_daily --data DIR --out DIR --year 2024 --month 3``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from suntally.catalog import JOBS
from suntally.operators.replay import SCHEDULES
from suntally.plans.studies import resolve_portfolios
from suntally.session import build_session


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


OPTIONS = {
    "year": {"type": int},
    "month": {"type": int, "help": "1 to 12; needs --year"},
    "first_date": {"type": date.fromisoformat, "help": "first local day"},
    "last_date": {"type": date.fromisoformat, "help": "last local day, inclusive"},
    "as_of": {"type": date.fromisoformat, "help": "the day to treat as today"},
    "train_before": {
        "type": date.fromisoformat,
        "help": "the first day that is held out",
    },
    "updated_utc": {"type": utc_time, "help": "the update time to record"},
    "sites": {"nargs": "+", "metavar": "NAME", "help": "plant names"},
    "portfolio": {"metavar": "NAME"},
    "schedule": {"choices": list(SCHEDULES)},
    "schedules": {"nargs": "+", "choices": list(SCHEDULES)},
    "in_euros": {"action": "store_true", "help": "convert at each month's rate"},
    "inbox_dir": {"help": "folder of delivered files"},
    "delimiter": {"metavar": "CHARACTER"},
    "csv_delimiter": {
        "metavar": "CHARACTER",
        "help": "also read price sheets saved as CSV with this delimiter",
    },
    "archive_dir": {"help": "folder with a subfolder of files per supplier"},
    "logbook": {"metavar": "PARQUET", "help": "table of the suppliers' issues"},
    "hours": {
        "metavar": "PARQUET",
        "help": "table of site_id, ts_utc and forecast_kwh",
    },
    "data_type": {"metavar": "NAME"},
    "look_back_days": {"type": int, "metavar": "N"},
    "revisions": {
        "nargs": "+",
        "type": int,
        "metavar": "N",
        "help": "in order of preference",
    },
    "horizon": {"help": "1_hah for hour-ahead, 1_dah for day-ahead"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "files_per_batch": {"type": int},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="suntally")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="folder for everything that jobs write",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the returned rows to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print the first N returned rows",
        )
        options = [
            param
            for param in inspect.signature(job).parameters.values()
            if param.kind is param.KEYWORD_ONLY
        ]
        for option in options:
            kwargs = (
                {"required": True}
                if option.default is option.empty
                else {"default": option.default}
            )
            group = (
                command.add_mutually_exclusive_group()
                if option.name == "sites"
                else command
            )
            group.add_argument(
                f"--{option.name.replace('_', '-')}", **kwargs, **OPTIONS[option.name]
            )
            if option.name == "sites":
                group.add_argument(
                    "--sites-of", metavar="PORTFOLIO", help="the plants of a portfolio"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    show_limit = options.pop("show")
    spark = SparkSession.getActiveSession() or build_session()
    if portfolio := options.pop("sites_of", None):
        options["sites"] = resolve_portfolios(
            spark, options["data_dir"], options["out_dir"], portfolio=portfolio
        )
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
    if show_limit:
        result.show(show_limit, truncate=False)


if __name__ == "__main__":
    main()
