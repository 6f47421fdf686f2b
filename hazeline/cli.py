"""Command-line interface with one subcommand per query, job and stream, named after its function."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.catalog import COMMANDS
from hazeline.errors import DataError
from hazeline.operators.slicers import Slicers
from hazeline.session import build_session
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.storage import Location
from hazeline.sources.tables import read_table
from hazeline.streaming.runner import TriggerConfig
from hazeline.study import Study

# Maps each command parameter to its CLI flag and argparse settings.
OPTIONS = {
    "data_dir": ("--data", {"help": "folder of stored tables"}),
    "raw_dir": ("--raw", {"help": "folder or .parquet archive of raw station files"}),
    "log_dir": ("--logs", {"help": "folder or .parquet archive of saved event logs"}),
    "log_path": ("--log", {"help": "one event log, under any name"}),
    "base_path": (
        "--base",
        {"help": "an earlier version of that log to compare it with"},
    ),
    "feed_dir": ("--feed", {"help": "folder in which Parquet files land"}),
    "registry": ("--stations", {"help": "the station registry, as Parquet or .csv"}),
    "study": ("--study", {"help": "JSON file with the study's first and last day"}),
    "names": (
        "--report",
        {"nargs": "+", "help": "standing reports, or .sql files; default: all reports"},
    ),
    "strict": ("--strict", {"action": "store_true", "help": "fail on any violation"}),
    "max_rows": (
        "--max-rows",
        {"type": int, "help": "fail if the batch has more rows"},
    ),
    "split": ("--split", {"type": date.fromisoformat, "help": "first day to score"}),
    "station_ids": ("--station", {"nargs": "+", "help": "stations in the slice"}),
    "seasons": (
        "--season",
        {"nargs": "+", "help": "seasons in the slice, such as 2022-23"},
    ),
    "years": (
        "--years",
        {"nargs": 2, "type": int, "help": "first and last year in the slice"},
    ),
    "roles": ("--role", {"nargs": "+", "help": "geographic roles in the slice"}),
    "in_season": (
        "--in-season",
        {
            "action": argparse.BooleanOptionalAction,
            "help": "only days in or off season",
        },
    ),
    "stages": ("--stage", {"nargs": "+", "type": int, "help": "stages in the slice"}),
    "directions": (
        "--direction",
        {"nargs": "+", "help": "directions of the events in the slice"},
    ),
    "actions": (
        "--action",
        {"nargs": "+", "help": "actions of the events in the slice"},
    ),
    "event_ids": ("--event", {"nargs": "+", "help": "ids of the events in the slice"}),
    "widths": (
        "--width",
        {"nargs": "+", "type": int, "help": "days on each side of an event"},
    ),
}
SLICERS = tuple(inspect.signature(Slicers).parameters)

# Commands that exit with code 1 when a check fails, mapped to the name of the validation results they write.
VALIDATIONS = {
    "validate_event_logs": "event_logs",
    "review_log_revisions": "event_logs",
    "check_log_file": "event_logs",
    "validate_daily_state": "daily_state",
    "validate_merged_panel": "merged_panel",
    "validate_event_panel": "event_panel",
    "panel_invariants": "invariants",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 for a failed check and 2 for invalid input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.save and not args.out_dir:
        parser.error("--save needs --out")
    try:
        return 0 if run_command(spark or build_session(), args) else 1
    except (DataError, FileNotFoundError, FileExistsError) as error:
        print(f"hazeline: {error}", file=sys.stderr)
        return 2


def run_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the command, optionally save and show its result, and return whether its checks passed."""
    command = COMMANDS[args.command]
    result = command(spark, **_build_command_kwargs(spark, command, args))
    if args.save:
        out = OutputFolder(spark, args.out_dir)
        write_result = out.write_csv if args.save == "csv" else out.write_table
        result = write_result(f"results/{args.command}", result)
    if args.show:
        result.show(args.show, truncate=40)

    validation_name = VALIDATIONS.get(args.command)
    return validation_name is None or OutputFolder(spark, args.out_dir).all_passed(
        validation_name
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Air-quality panels and event studies."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        parameters = inspect.signature(function).parameters
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in parameters:
            if parameter in OPTIONS:
                flag, settings = OPTIONS[parameter]
                required = parameters[parameter].default is inspect.Parameter.empty
                subparser.add_argument(
                    flag, dest=parameter, required=required, **settings
                )
        if "slicers" in parameters:
            subparser.add_argument(
                "--unsliced", action="store_true", help="keep everything"
            )
            for slicer in SLICERS:
                subparser.add_argument(
                    OPTIONS[slicer][0], dest=slicer, **OPTIONS[slicer][1]
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
            subparser.add_argument(
                "--every",
                help='keep running, and look for files every "5 minutes", say',
            )
        subparser.add_argument(
            "--out",
            dest="out_dir",
            required="out_dir" in parameters,
            help="output folder",
        )
        subparser.add_argument(
            "--save",
            choices=("csv", "parquet"),
            help="also save the result below --out",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
    return parser


def _build_command_kwargs(
    spark: SparkSession, command: Callable[..., DataFrame], args: argparse.Namespace
) -> dict:
    """Build the command's keyword arguments from the CLI options. Omitted options use the function's defaults."""
    parameters = inspect.signature(command).parameters
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    kwargs = {name: provided_args[name] for name in parameters if name in provided_args}
    if "registry" in kwargs:
        kwargs["registry"] = read_table(spark, args.registry, "stations")
    if "study" in kwargs:
        kwargs["study"] = Study.from_json(Location(spark, args.study).read_text())
    if "slicers" in parameters and (
        args.unsliced or provided_args.keys() & set(SLICERS)
    ):
        kwargs["slicers"] = Slicers(
            **{name: provided_args.get(name) for name in SLICERS}
        )
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.every)
    return kwargs
