"""Turn advertising impression logs into each creative's likeliest clickers per day."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, Row, SparkSession

from clickrank.errors import InputError
from clickrank.operators.audiences import measure_overlap
from clickrank.operators.audit import count_bad_rows
from clickrank.operators.columns import union_with_source
from clickrank.plans.daily import deliver_day
from clickrank.plans.features import append_feature_day
from clickrank.plans.reports import compare_with_earlier_files, measure_calibration
from clickrank.plans.run import STEPS, AudienceRun
from clickrank.plans.score import score_feature_table
from clickrank.plans.workspace import Workspace
from clickrank.runtime.session import start_session
from clickrank.schema import DAY, LOG_NAME, LOG_NAMES, SCORE_TABLE_COLUMNS
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources.daily_files import AUDIENCE_FILE_SCHEMA, read_daily_files
from clickrank.sources.log_folders import read_delivered_log, read_delivered_logs
from clickrank.sources.stages import write_stage

_SOURCE_HELP = "folder of the delivery, with train_dataset/, test_dataset/ and submit/"
_RUN_HELP = "output folder of a finished run"
_WORKSPACE_HELP = (
    "folder for the stored tables, the model, the report and the daily files"
)


def _add_settings(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("settings", "see clickrank.settings.Settings")
    for setting in fields(Settings):
        is_list = isinstance(setting.default, tuple)
        options.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=str if is_list else type(setting.default),
            nargs="*" if is_list else None,
            default=setting.default,
            metavar="VALUE",
            help=f"default: {' '.join(setting.default) if is_list else setting.default}",
        )


def parse_settings(arguments: argparse.Namespace) -> Settings:
    """Build ``Settings`` from the parsed command-line arguments."""
    values = {
        setting.name: getattr(arguments, setting.name) for setting in fields(Settings)
    }
    tuples = {
        name: tuple(value) for name, value in values.items() if isinstance(value, list)
    }
    return Settings(**values | tuples)


def _print_report(report_df: DataFrame) -> list[Row]:
    rows = report_df.collect()
    for line in (report_df.columns, *rows):
        print(*line, sep="\t")
    return rows


def _create_audience_run(
    spark: SparkSession, arguments: argparse.Namespace
) -> AudienceRun:
    workspace = Workspace(arguments.output)
    return AudienceRun(spark, arguments.source, workspace, parse_settings(arguments))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run all steps, from raw logs and templates to the daily audience files."""
    _create_audience_run(spark, arguments).run(arguments.resume, arguments.until)


def _run_step(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one step again from the stored output of the one before."""
    _create_audience_run(spark, arguments).run_step(arguments.step)


def _validate_delivery(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count the bad rows of each day of a delivery, and fail if a day is unusable."""
    logs = read_delivered_logs(spark, arguments.source)
    counts_df = union_with_source(
        {name: count_bad_rows(log_df) for name, log_df in logs.items()}
    )
    rows = _print_report(counts_df.orderBy(LOG_NAME, DAY))
    if invalid_days := [
        f"{row[LOG_NAME]} {row[DAY]}" for row in rows if not row.usable
    ]:
        raise InputError(f"Malformed user ids or labels in: {', '.join(invalid_days)}")


def _append_day(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add or replace one day's features in a stored table."""
    log_name, day = arguments.log, arguments.day
    log_df = read_delivered_log(spark, arguments.source, log_name, [day])
    append_feature_day(log_df, log_name, day, arguments.output)


def _apply_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a stored feature table with a saved model."""
    scores_df = score_feature_table(
        spark, arguments.model, arguments.features, arguments.days
    )
    write_stage(scores_df.select(*SCORE_TABLE_COLUMNS), arguments.output)


def _export_daily_audience(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write one day's audience file from its log folder and a saved model."""
    run = _create_audience_run(spark, arguments)
    deliver_day(
        run.templates(),
        run.source,
        arguments.day,
        arguments.model,
        run.workspace,
        run.settings,
    )


def _show_calibration(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show predicted against observed click rates on a run's held-out day."""
    _print_report(measure_calibration(spark, Workspace(arguments.run)).orderBy("band"))


def _compare_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store, per creative and day, how a run's audiences differ from earlier daily files."""
    workspace = Workspace(arguments.run)
    comparison_df = compare_with_earlier_files(
        spark, workspace, arguments.earlier, arguments.days
    )
    write_stage(comparison_df, arguments.output)


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show how far two folders of daily audience files agree."""
    audience_dfs = (
        read_daily_files(spark, folder, arguments.days, AUDIENCE_FILE_SCHEMA)
        for folder in (arguments.first, arguments.second)
    )
    _print_report(measure_overlap(*audience_dfs).orderBy(DAY))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="clickrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, **required: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option, help_text in required.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    run = add_command("run", _run, source=_SOURCE_HELP, output=_WORKSPACE_HELP)
    run.add_argument(
        "--resume", action="store_true", help="keep the steps that have finished"
    )
    run.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="stop after this step"
    )
    _add_settings(run)

    step = add_command("step", _run_step, source=_SOURCE_HELP, output=_WORKSPACE_HELP)
    step.add_argument("step", choices=STEPS)
    _add_settings(step)

    add_command("check", _validate_delivery, source=_SOURCE_HELP)

    append_day = add_command(
        "append-day",
        _append_day,
        source=_SOURCE_HELP,
        day="yyyy-MM-dd",
        output="feature table",
    )
    append_day.add_argument("--log", choices=LOG_NAMES, required=True)

    apply_model = add_command(
        "apply-model",
        _apply_model,
        model="saved model",
        features="feature table",
        output="scores",
    )
    apply_model.add_argument("--days", nargs="+", help="score only these days")

    compare = add_command(
        "compare", _compare, first="daily files", second="other daily files"
    )
    compare_run = add_command(
        "compare-run",
        _compare_run,
        run=_RUN_HELP,
        earlier="daily files",
        output="report table",
    )
    for command in (compare, compare_run):
        command.add_argument("--days", nargs="+", default=DEFAULTS.scoring_days)

    add_command("calibration", _show_calibration, run=_RUN_HELP)

    daily = {
        "day": "yyyy-MM-dd",
        "model": "saved model",
        "output": "folder for the daily output",
    }
    _add_settings(
        add_command("deliver-day", _export_daily_audience, source=_SOURCE_HELP, **daily)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickrank").setLevel(logging.INFO)
    try:
        arguments.action(start_session("clickrank"), arguments)
    except InputError as error:
        print(f"clickrank: {error}", file=sys.stderr)
        return 1
    return 0
