"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from tallyhouse import jobs
from tallyhouse.plans.load.errors import LoadError
from tallyhouse.plans.prepare.geography import UnknownStateError
from tallyhouse.session import build_session
from tallyhouse.sources.landing import Patterns
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)

_PARSERS: dict[object, Callable] = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Patterns: json.loads,
}
_MAX_DISPLAY_ROWS = 20


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = _PARSERS.get(value_type, value_type)
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, type=converter, nargs="+", default=parameter.default)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build and analyse a warehouse of county counts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the inputs")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--master",
            help="where to run, such as local[8] (default: as Spark is configured)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show or save its result. Return exit code 1 if a load was rejected or failed."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(options.pop("master"))
    try:
        result_df = getattr(jobs, job_name)(spark, **options)
    except (LoadError, UnknownStateError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
    if out_dir := options.get("out_dir"):
        release = Store(spark, out_dir).current()
        for dataset in sorted(release.datasets):
            print(f"{dataset}: {' '.join(release.folders(dataset))}")
    return int(job_name == "strict_load_errors" and not result_df.isEmpty())
