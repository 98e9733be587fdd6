"""The command line: run jobs, import and request downloads, manage releases and locate tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException

from shirestats.jobs import JOBS, PACKAGES
from shirestats.plans.loading.requests import (
    RequestResult,
    build_series_requests,
    request_employment,
    request_series,
)
from shirestats.plans.loading.store import ResponseStore
from shirestats.plans.marts.from_archives import Archives
from shirestats.plans.marts.releases import ReleaseManager
from shirestats.session import build_session
from shirestats.settings import Settings
from shirestats.sources.downloads import import_downloads
from shirestats.sources.inputs import Inputs
from shirestats.storage.serving import ServingLayer, open_table
from shirestats.storage.tables import Table, expire_superseded_versions


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"shirestats: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shirestats", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show every job").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job and store its result")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="the folder of input tables")
    run.add_argument(
        "--output", required=True, help="the folder for everything that is written"
    )
    run.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N rows of the result"
    )
    run.add_argument(
        "--keep-result",
        action="store_true",
        help="store the returned rows even if the job writes tables of its own",
    )
    run.add_argument(
        "--expire",
        action="store_true",
        help="at the end, remove the copies that this run wrote and then superseded",
    )
    _add_year_options(run)
    run.set_defaults(command=_run_jobs)

    ingest = subparsers.add_parser(
        "import", help="add downloaded files to the saved responses"
    )
    ingest.add_argument(
        "downloads", help="a folder of <feed>/<name>=<value>/.../<file>"
    )
    ingest.add_argument("--input", required=True, help="the folder of input tables")
    ingest.set_defaults(command=_import_responses)

    archive = subparsers.add_parser(
        "archive", help="copy series and employment files of any size"
    )
    archive.add_argument(
        "downloads", help="a folder of <feed>/<name>=<value>/.../<file>"
    )
    archive.add_argument(
        "--output", required=True, help="the folder that holds the archives"
    )
    archive.set_defaults(command=_archive)

    load = subparsers.add_parser(
        "load", help="parse and store the saved responses that are new"
    )
    load.add_argument("--input", required=True, help="the folder of input tables")
    load.add_argument(
        "--store", required=True, help="the folder of the loaded responses"
    )
    load.add_argument(
        "--again", type=int, nargs="+", metavar="ID", help="load these anew"
    )
    load.set_defaults(command=_load)

    locate = subparsers.add_parser(
        "locate", help="show where a table's current files are"
    )
    locate.add_argument(
        "table", help="a table's folder, such as <output>/current/series"
    )
    locate.set_defaults(command=_print_locations)

    _add_release_commands(subparsers.add_parser)
    _add_request_commands(
        subparsers.add_parser(
            "request", help="read figures from an archive of raw files"
        )
    )
    return parser


def _add_release_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    release = add_parser("release", help="publish the three tables together")
    release.add_argument("--input", required=True, help="the folder of input tables")
    release.add_argument(
        "--before",
        type=_parse_utc_timestamp,
        metavar="TIME",
        help="use only what was fetched before (UTC)",
    )
    release.add_argument(
        "--stage", action="store_true", help="build and check, but do not serve"
    )
    _add_year_options(release)
    release.set_defaults(command=_release)

    compare = add_parser("compare", help="list the figures in which a release differs")
    compare.add_argument("release", type=int)
    compare.add_argument(
        "--against", type=int, metavar="RELEASE", help="default: the live tables"
    )
    compare.set_defaults(command=_compare_releases)

    promote = add_parser("promote", help="make a staged release live")
    promote.add_argument("release", type=int)
    promote.add_argument(
        "--max-loss",
        type=float,
        metavar="SHARE",
        help="refuse to blank more of a table's figures",
    )
    promote.set_defaults(command=_promote_release)

    rollback = add_parser("rollback", help="serve an earlier release again")
    rollback.add_argument("release", type=int)
    rollback.set_defaults(command=_rollback_release)

    restore = add_parser("restore", help="mend a stopped switch and show all switches")
    restore.set_defaults(command=_restore)
    for subparser in (release, compare, promote, rollback, restore):
        subparser.add_argument(
            "--output", required=True, help="the folder of the published tables"
        )


def _add_request_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True)
    employment = subparsers.add_parser(
        "employment", help="by year, quarter and industry"
    )
    employment.add_argument(
        "--years", type=int, nargs="+", metavar="YEAR", help="default: all"
    )
    employment.add_argument(
        "--quarter", help="1 to 4, or a for the annual file; default: all"
    )
    employment.add_argument("--industry", help="default: all")
    employment.set_defaults(command=_request_employment)

    series = subparsers.add_parser("series", help="by id, between two dates")
    series.add_argument("ids", nargs="+", metavar="ID")
    series.add_argument(
        "--first", type=date.fromisoformat, default=date.min, metavar="DATE"
    )
    series.add_argument(
        "--last", type=date.fromisoformat, default=date.max, metavar="DATE"
    )
    series.add_argument(
        "--annual", action="store_true", help="give the mean of each year"
    )
    series.set_defaults(command=_request_series)
    for subparser in (employment, series):
        subparser.add_argument(
            "--archive", required=True, help="such as <output>/archive/series"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the answers"
        )
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N rows"
        )


def _add_year_options(parser: argparse.ArgumentParser) -> None:
    for setting in fields(Settings):
        flag = f"--{setting.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=int, metavar="YEAR", help=f"default: {setting.default}"
        )


def _get_year_overrides(arguments: argparse.Namespace) -> dict[str, int]:
    year_args = {
        setting.name: getattr(arguments, setting.name) for setting in fields(Settings)
    }
    return {name: year for name, year in year_args.items() if year is not None}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(f"\n{package.__doc__}")
        for name in package.__all__:
            print(f"  {name:32}{inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _run_jobs(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    year_overrides = _get_year_overrides(arguments)
    if year_overrides and "settings" not in job_params:
        raise ValueError(f"{arguments.job} covers all years and takes no year settings")
    defaults = (
        job_params["settings"].default if "settings" in job_params else Settings()
    )
    options = {
        "output_dir": arguments.output,
        "settings": replace(defaults, **year_overrides),
    }

    spark = build_session()
    result_df = job(
        spark, arguments.input, **{k: v for k, v in options.items() if k in job_params}
    )
    output_path = arguments.output
    if arguments.keep_result or "output_dir" not in job_params:
        result_table = Table(spark, f"{arguments.output}/results/{arguments.job}")
        result_df = result_table.overwrite(result_df)
        output_path = result_table.location()
    print(f"{arguments.job}: {result_df.count()} rows, written under {output_path}")
    if arguments.show:
        result_df.show(arguments.show, truncate=False)
    if arguments.expire:
        print(
            f"{len(expire_superseded_versions(spark, arguments.output))} superseded folders removed"
        )


def _import_responses(arguments: argparse.Namespace) -> None:
    n_added = import_downloads(
        Inputs(build_session(), arguments.input), arguments.downloads
    )
    print(f"{n_added} responses added")


def _archive(arguments: argparse.Namespace) -> None:
    rejected_df = Archives(build_session(), arguments.output).add_files(
        arguments.downloads
    )
    print(
        f"archived under {arguments.output}/archive; {rejected_df.count()} could not be filed"
    )
    if not rejected_df.isEmpty():
        rejected_df.selectExpr("rejected AS file", "reason").show(truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    inputs = Inputs(build_session(), arguments.input)
    store = ResponseStore(inputs.spark, arguments.store)
    responses = inputs["saved_responses"]
    if arguments.again:
        store.forget(responses.where(responses["response_id"].isin(arguments.again)))
    store.load(responses)
    counts_df = store.contributions().groupBy("run_no", "feed", "verdict").count()
    for run_no, feed, verdict, n_responses in sorted(counts_df.collect()):
        print(f"run {run_no}\t{feed}\t{verdict}\t{n_responses}")


def _request_employment(arguments: argparse.Namespace) -> None:
    filters = arguments.years, arguments.quarter, arguments.industry
    result = request_employment(
        build_session(), arguments.archive, *filters, arguments.output
    )
    _write_request_results(result, arguments)


def _request_series(arguments: argparse.Namespace) -> None:
    request_params = arguments.ids, arguments.first, arguments.last, arguments.annual
    requests = build_series_requests(build_session(), *request_params)
    result = request_series(arguments.archive, requests, arguments.output)
    _write_request_results(result, arguments)
    for request in result.unanswered.sort("series_id").collect():
        print(f"no observations of {request.series_id}")


def _write_request_results(
    result: RequestResult, arguments: argparse.Namespace
) -> None:
    table = Table(result.rows.sparkSession, f"{arguments.output}/answers")
    result_df = table.overwrite(result.rows)
    n_quarantined = result.quarantine.count()
    print(
        f"{result_df.count()} rows and {n_quarantined} in quarantine, written under {table.location()}"
    )
    if arguments.show:
        result_df.show(arguments.show, truncate=False)


def _release(arguments: argparse.Namespace) -> None:
    spark = build_session()
    settings = Settings(**_get_year_overrides(arguments))
    manager = ReleaseManager(spark, arguments.output)
    release = manager.stage(Inputs(spark, arguments.input), arguments.before, settings)
    if not arguments.stage:
        manager.serve(release.number)
    print(f"release {release.number} is {'staged' if arguments.stage else 'live'}")


def _compare_releases(arguments: argparse.Namespace) -> None:
    manager = ReleaseManager(build_session(), arguments.output)
    table = Table(manager.spark, f"{arguments.output}/changes/figures")
    changes_df = table.overwrite(manager.compare(arguments.release, arguments.against))
    for mart, change, n_values in sorted(
        changes_df.groupBy("mart", "change").count().collect()
    ):
        print(f"{mart}\t{change}\t{n_values}")
    print(f"{changes_df.count()} figures differ, written under {table.location()}")


def _promote_release(arguments: argparse.Namespace) -> None:
    manager = ReleaseManager(build_session(), arguments.output)
    print(
        f"release {manager.serve(arguments.release, arguments.max_loss).release} is live"
    )


def _rollback_release(arguments: argparse.Namespace) -> None:
    switch = ReleaseManager(build_session(), arguments.output).roll_back(
        arguments.release
    )
    print(f"release {switch.release} is live")


def _restore(arguments: argparse.Namespace) -> None:
    serving_layer = ServingLayer(build_session(), arguments.output)
    if not serving_layer.live():
        raise FileNotFoundError(f"nothing has been published at {arguments.output}")
    serving_layer.restore()
    for switch in serving_layer.switches():
        release_label = f"release {switch.release}" if switch.release else "no release"
        print(
            f"switch {switch.number}\t{switch.made_at}\t{switch.action}\t{release_label}"
        )
    for name in serving_layer.live():
        print(f"table\t{serving_layer.table(name).catalog_name}")


def _print_locations(arguments: argparse.Namespace) -> None:
    table = open_table(build_session(), arguments.table)
    superseded = table.superseded()
    version = table.current()
    print(f"version\t{version.number}")
    layers = [("parquet", name) for name in version.layers]
    for role, name in [*layers, *version.companions.items()]:
        print(f"{role}\t{table.folder.locate(name)}")
    for path in superseded:
        print(f"superseded\t{path}")
