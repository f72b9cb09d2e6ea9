"""Build, check, publish and query food-composition releases.

Exits with 0 on success, 1 if a release fails its checks, and 2 if an input or a query is at fault.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.catalog.questions import get_food_profile, compute_single_recipe_totals
from larder.catalog.screens import Bound, get_top_foods_in_category
from larder.changes.corrections import get_release_values
from larder.changes.diff import diff_values
from larder.jobs import AREAS, get_all_jobs, get_area_jobs
from larder.plans.build import build
from larder.plans.monthly import run_monthly
from larder.plans.playground import FOOD_PREVIEW, run_sql
from larder.plans.publish import ReleaseShelf, verify_checksums
from larder.plans.revise import publish_corrections, publish_update
from larder.quality.validation import Thresholds, validate_stored
from larder.search.index import load_indexes
from larder.search.phrase import search_foods, search_nutrient_names
from larder.session import create_session
from larder.sources.feeds import FEED_FORMATS, Feed, open_feed
from larder.sources.lookups import Lookups, look_up
from larder.sources.release import IncompleteReleaseError, open_release
from larder.sources.tables import write_table
from larder.streaming.ingest import LandingIngestion

SUCCESS, CHECK_FAILED, BAD_INPUT = 0, 1, 2

_PARSERS = {int: int, float: float, date: date.fromisoformat}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        outcome = args.command(
            SparkSession.getActiveSession() or create_session(), args
        )
        return (
            _output_result(outcome, args) if isinstance(outcome, DataFrame) else outcome
        )
    except (
        FileNotFoundError,
        IncompleteReleaseError,
        ValueError,
        PySparkException,
    ) as error:
        print(f"error: {str(error).strip()}", file=sys.stderr)
        return BAD_INPUT


def _build(spark: SparkSession, args: Arguments) -> int:
    """build a release from a feed"""
    report = build(
        _load_feed(spark, args),
        args.release,
        args.report,
        search_indexes=not args.no_search_indexes,
    )
    print(json.dumps(asdict(report), ensure_ascii=False, indent=2))
    return SUCCESS


def _validate(spark: SparkSession, args: Arguments) -> int:
    """run every check on a release and list all failures"""
    validation = validate_stored(
        spark,
        args.release,
        _build_thresholds(args),
        require_indexes=args.require_indexes,
    )
    for check in validation.checks:
        print(f"{check.name}: {check.observed}")
    for failure in validation.failures:
        print(f"FAILED: {failure}")
    return SUCCESS if validation.passed else CHECK_FAILED


def _monthly(spark: SparkSession, args: Arguments) -> int:
    """build, validate, and publish under a dated version if every check passes"""
    run = run_monthly(
        _load_feed(spark, args), args.releases, args.date, _build_thresholds(args)
    )
    print(f"{run.summary()}\nWritten to {run.folder}")
    return SUCCESS if run.published else CHECK_FAILED


def _package(spark: SparkSession, args: Arguments) -> int:
    """publish a release as it is, under a dated version with checksums"""
    shelf = ReleaseShelf(spark, args.releases)
    version, _ = shelf.package(open_release(spark, args.release), args.date)
    print(shelf.path(version))
    return SUCCESS


def _correct(spark: SparkSession, args: Arguments) -> int:
    """publish a release with a table of corrections applied, under a dated version"""
    shelf = ReleaseShelf(spark, args.releases)
    changes = spark.read.parquet(args.changes)
    print(
        shelf.path(
            publish_corrections(
                open_release(spark, args.release), changes, shelf, args.date
            )
        )
    )
    return SUCCESS


def _update(spark: SparkSession, args: Arguments) -> DataFrame:
    """publish what a feed builds under the ids of a stored release, with the changes that lead there"""
    shelf = ReleaseShelf(spark, args.releases)
    return publish_update(
        open_release(spark, args.release),
        _load_feed(spark, args).records,
        shelf,
        args.date,
    )


def _verify(spark: SparkSession, args: Arguments) -> int:
    """compare the files of a published release with its checksums"""
    status = SUCCESS
    for damaged in (
        verify_checksums(spark, args.release).where(~col("ok")).toLocalIterator()
    ):
        print(f"FAILED: {damaged.file}")
        status = CHECK_FAILED
    return status


def _ingest(spark: SparkSession, args: Arguments) -> int:
    """append the cleaned records of files that have landed since the last time"""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    LandingIngestion(spark, args.tables, args.landing).watch(
        **trigger
    ).awaitTermination()
    return SUCCESS


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """answer a SQL query over the five tables, search_foods(phrase) and search_nutrients(phrase)"""
    return run_sql(
        open_release(spark, args.release),
        args.query,
        indexes=load_indexes(spark, args.release),
    )


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """find the foods, or nutrients, whose names contain a term"""
    return (search_nutrient_names if args.nutrients else search_foods)(
        spark, args.release, args.term
    )


def _lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    """fetch the rows with one key without scanning the table"""
    return look_up(spark, args.release, args.table, args.column, args.value)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """list every measurement of a food"""
    return get_food_profile(Lookups(spark, args.release), args.by, args.food).orderBy(
        "food_id", "nutrient_id"
    )


def _recipe(spark: SparkSession, args: Arguments) -> DataFrame:
    """total the energy and macronutrients of one recipe"""
    lookups = Lookups(spark, args.release)
    ingredients = [name for name, _ in args.lines]
    known = (
        lookups.rows_with("foods", args.by, ingredients)
        .select(args.by)
        .distinct()
        .collect()
    )
    for unknown in sorted(set(ingredients) - {name for (name,) in known}):
        print(f"warning: {unknown} matches no food and adds nothing", file=sys.stderr)
    return compute_single_recipe_totals(lookups, args.lines, args.by)


def _screen(spark: SparkSession, args: Arguments) -> DataFrame:
    """list a category's best foods within some bounds, or without any its first foods"""
    return get_top_foods_in_category(
        open_release(spark, args.release), args.category, args.bounds, args.limit
    )


def _diff(spark: SparkSession, args: Arguments) -> DataFrame:
    """list the measurements that differ between two releases"""
    return diff_values(
        *(
            get_release_values(open_release(spark, folder))
            for folder in (args.old, args.new)
        )
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a named job on a folder of tables"""
    job = get_all_jobs()[args.name]
    optional = list(inspect.signature(job).parameters.values())[2:]
    parsers = {
        parameter.name: _PARSERS.get(type(parameter.default), str)
        for parameter in optional
    }
    given = {"output_dir": args.output} if "output_dir" in parsers else {}
    for name, _, value in (argument.partition("=") for argument in args.arguments):
        if name not in parsers:
            raise ValueError(
                f"{args.name} has no parameter {name}; it has {', '.join(parsers) or 'none'}"
            )
        given[name] = parsers[name](value)
    return job(spark, args.tables, **given)


def _load_feed(spark: SparkSession, args: Arguments) -> Feed:
    """Refuses input of which no file can be read, which would replace a release with an empty one."""
    feed = open_feed(spark, args.feed, args.format)
    if feed.delivery and not feed.delivery.file_counts()["files_read"]:
        raise ValueError(
            f"no readable ZIP or JSON file in {args.feed}; is --format right?"
        )
    return feed


def _output_result(rows: DataFrame, args: Arguments) -> int:
    if args.output:
        rows = write_table(rows, args.output, f"{args.name}_result")
    rows.show(args.rows, truncate=60)
    return SUCCESS


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )


def _recipe_line(text: str) -> tuple[str, float]:
    ingredient, grams = text.rsplit("=", 1)
    return ingredient, float(grams)


def _bound(text: str) -> Bound:
    nutrient, limits = text.rsplit("=", 1)
    above, below = limits.split(":")
    return Bound(nutrient, float(above or "-inf"), float(below or "inf"))


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines += ["", f"{area}:"]
        lines += [
            f"  {name:26} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in get_area_jobs(area).items()
        ]
    return "\n".join(lines).replace("``", "")


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    feed, checks, dated, rows = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    formats = "; ".join(f"{name}: {meaning}" for name, meaning in FEED_FORMATS.items())
    feed.add_argument("--format", choices=FEED_FORMATS, default="files", help=formats)
    for field in fields(Thresholds):
        option = f"--{field.name.replace('_', '-')}"
        checks.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
    dated.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    rows.add_argument("--rows", type=int, default=20, help="how many rows to print")
    rows.add_argument(
        "--output",
        help="folder for the whole result, and for any tables that the job writes",
    )
    return feed, checks, dated, rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    feed, checks, dated, rows = _build_parent_parsers()

    def add(
        command: Command, positionals: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command, name=name)
        for positional in positionals.split():
            subparser.add_argument(positional)
        return subparser

    building = add(_build, "feed release", feed)
    building.add_argument("--report", help="where to write the JSON report")
    building.add_argument("--no-search-indexes", action="store_true")
    add(_validate, "release", checks).add_argument(
        "--require-indexes", action="store_true"
    )
    add(_monthly, "feed releases", feed, checks, dated)
    add(_package, "release releases", dated)
    add(_correct, "release changes releases", dated)
    add(_update, "release feed releases", feed, dated, rows)
    add(_verify, "release")
    add(_ingest, "landing tables").add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    add(_sql, "release", rows).add_argument("query", nargs="?", default=FOOD_PREVIEW)
    add(_search, "release term", rows).add_argument("--nutrients", action="store_true")
    add(_lookup, "release table column value", rows)
    add(_profile, "release food", rows).add_argument(
        "--by", choices=("name_zh", "code", "id"), default="name_zh"
    )
    recipe = add(_recipe, "release", rows)
    recipe.add_argument(
        "lines", nargs="+", type=_recipe_line, metavar="ingredient=grams"
    )
    recipe.add_argument("--by", choices=("name_zh", "code"), default="name_zh")
    screen = add(_screen, "release category", rows)
    screen.add_argument(
        "bounds", nargs="*", type=_bound, metavar="nutrient=above:below"
    )
    screen.add_argument("--limit", type=int, default=10)
    add(_diff, "old new", rows)
    running = add(_run, "", rows)
    running.add_argument("name", choices=get_all_jobs(), metavar="job")
    running.add_argument("tables")
    running.add_argument("arguments", nargs="*", metavar="parameter=value")
    running.epilog, running.formatter_class = (
        _format_job_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser
