"""Load job postings and city lists into a warehouse, and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from jobatlas.functions.logs import LINE_FORMAT
from jobatlas.operators.search import posting_matches
from jobatlas.plans.cities import prepare_city_list
from jobatlas.plans.databases import replicate_tables
from jobatlas.plans.elt import EltPipeline
from jobatlas.plans.replication import CITIES, JOBS
from jobatlas.queries import catalog
from jobatlas.session import build_session
from jobatlas.settings import Settings, SettingsError
from jobatlas.sources.database import SOURCE_SETTINGS_PREFIX, Database
from jobatlas.sources.datasets import read_gazetteer_at
from jobatlas.sources.folders import Folder
from jobatlas.sources.pages import stream_responses
from jobatlas.sources.store import Store
from jobatlas.streaming.ingest import ingest_pages


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format=LINE_FORMAT)
    try:
        options.command(options)
    except SettingsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run_pipeline)
    run.add_argument("config", help="the load's settings, as TOML, JSON or YAML")
    run.add_argument(
        "--only",
        choices=("serve", "report"),
        help="just the warehouse, or just replicas and marts",
    )

    stream = add_command("follow", _stream_postings)
    stream.add_argument("config", help="the load's settings, as TOML, JSON or YAML")
    stream.add_argument(
        "--every",
        help="how often to look for pages, such as '1 minute'; by default just once",
    )

    prepare = add_command("groom", _prepare_cities)
    prepare.add_argument("listing", help="the downloaded city list, as CSV")
    prepare.add_argument("gazetteer", help="the gazetteer, as Parquet")
    prepare.add_argument("store", help="the folder for the resulting CSV folders")

    replicate = add_command("replicate", _replicate)
    replicate.add_argument(
        "--jobs", default="stored_jobs", help="the table of postings"
    )
    replicate.add_argument(
        "--cities", default="city_population", help="the table of cities"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="see the command 'list'"
    )
    query.add_argument("data", help="the folder with the input tables")
    query.add_argument("--store", help="where to keep the tables that the query stores")
    query.add_argument(
        "--folder",
        help="your own extract or mart files, for a query that is defined by files",
    )
    query.add_argument("--mart", help="which of that folder's marts to return")
    query.add_argument(
        "--output",
        help="a new folder for the whole result, as Parquet; by default its top is shown",
    )

    unused = add_command("unused", _list_unused_paths)
    unused.add_argument(
        "store", help="a warehouse, a reporting store or any other folder of tables"
    )

    add_command("list", _list_queries)
    return parser


def _run_pipeline(options: argparse.Namespace) -> None:
    """Ingest, serve, replicate and build the marts, then show table row counts."""
    settings = Settings.from_file(options.config)
    pipeline = EltPipeline(build_session(), settings)
    pipeline.run(serve=options.only != "report", report=options.only != "serve")
    _show(pipeline.row_counts())


def _stream_postings(options: argparse.Namespace) -> None:
    """Stream incoming API pages into the cleaned postings table."""
    settings = Settings.from_file(options.config)
    if settings.page_format is None:
        raise SettingsError("Only a feed of pages can be followed.")
    spark = build_session()
    responses = stream_responses(spark, settings.feed_path, settings.page_format)
    gazetteer = read_gazetteer_at(spark, settings.gazetteer_path)
    predicate = posting_matches(settings.search_query, settings.search_location)
    ingest_pages(
        responses,
        gazetteer,
        Store(spark, settings.warehouse_path),
        options.every,
        predicate,
    ).awaitTermination()


def _prepare_cities(options: argparse.Namespace) -> None:
    """Prepare a downloaded city list, and print the path to use as cities_path."""
    store = Store(build_session(), options.store)
    prepare_city_list(
        options.listing, read_gazetteer_at(store.spark, options.gazetteer), store
    )
    print(store.path("cities_prepared"))


def _replicate(options: argparse.Namespace) -> None:
    """Upsert postings and cities from one database into another, then show the result."""
    spark = build_session()
    source = Database.required(spark, SOURCE_SETTINGS_PREFIX)
    destination = Database.required(spark)
    replicate_tables(
        source, destination, {options.jobs: JOBS, options.cities: CITIES}
    ).show(100)


def _query(options: argparse.Namespace) -> None:
    """Run one job or report on a data folder."""
    query = catalog()[options.name]
    parameters = inspect.signature(query).parameters
    if options.store and "store_dir" not in parameters:
        raise SettingsError(
            f"{options.name} stores no tables; use --output to keep its result."
        )
    optional_args = {
        "store_dir": options.store,
        "folder": options.folder,
        "mart": options.mart,
    }
    kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported := kwargs.keys() - parameters.keys():
        raise SettingsError(f"{options.name} takes no --{min(unsupported)}.")
    result = query(build_session(), options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_unused_paths(options: argparse.Namespace) -> None:
    """Print a store's unreferenced paths, for a retention job to delete while no other job is running."""
    store = Store(build_session(), options.store)
    for name in Folder(store.spark, store.root).names():
        for path in (
            [store.path(name)]
            if name.endswith(".earlier")
            else store.table(name).unused_paths()
        ):
            print(path)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the jobs and reports that 'query' can run."""
    for name, query in catalog().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _show(df: DataFrame) -> None:
    df.show(25, truncate=40)
