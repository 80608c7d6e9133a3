"""Command-line interface for scheduled jobs and ad hoc queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadtide.periods import TimeRange, date_range, to_date, to_instant
from roadtide.plans import compaction, daily, maps
from roadtide.queries.catalogue import discover_queries
from roadtide.session import build_session
from roadtide.sources import portal
from roadtide.sources.tables import read_table
from roadtide.sources.transport import Transport, get_over_http
from roadtide.sources.warehouse import Warehouse

Arguments = argparse.Namespace

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    tuple: {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    transport: Transport = get_over_http,
) -> None:
    """Run one command. Arguments are validated before the Spark session is started."""
    args = _build_parser().parse_args(argv, Arguments(transport=transport))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadtide").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Publish the zone table and the lookup table of sensors seen in the last 24 hours."""
    daily.publish_lookup(
        _fetch_last_24_hours(spark, args),
        _zones(spark, args),
        Warehouse(spark, args.root),
    )


def _daily_run(spark: SparkSession, args: Arguments) -> None:
    """Ingest, store and export one run date. The lookup table must already be published."""
    daily.run_day(
        _build_source(spark, args),
        Warehouse(spark, args.root),
        args.date,
        args.single_file,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw data for the given run dates without transforming it."""
    daily.land_raw(_build_source(spark, args), Warehouse(spark, args.root), args.date)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the stored readings for a range of run dates."""
    daily.backfill(
        _build_source(spark, args), Warehouse(spark, args.root), args.first, args.last
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Ingest and store the incomplete run dates in a range."""
    daily.catch_up(
        _build_source(spark, args), Warehouse(spark, args.root), args.first, args.last
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Ingest, store and export downloads for a range of run dates, using a lookup table built from them."""
    run_dates = date_range(args.first, args.last)
    daily.load_downloads(
        _build_source(spark, args),
        Warehouse(spark, args.root),
        run_dates,
        _zones(spark, args),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in a readings table."""
    compaction.compact(spark, args.table, args.rows_per_file)


def _maps(spark: SparkSession, args: Arguments) -> None:
    """Write the congestion maps and labels for the last 24 hours as GeoJSON."""
    readings_df = _fetch_last_24_hours(spark, args)
    zones_df = _zones(spark, args)
    maps.publish_hourly_layers(
        readings_df, zones_df, args.as_of, f"{args.root}/maps", args.title_prefix
    )
    maps.publish_labels(readings_df, zones_df, f"{args.root}/labels")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Preview the result of a predefined query, or write the full result as Parquet."""
    result_df = args.query(
        spark,
        args.tables,
        **{name: getattr(args, name) for name in _get_query_defaults(args.query)},
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_source(spark: SparkSession, args: Arguments) -> daily.Source:
    if args.tables:
        return daily.table_source(read_table(spark, args.tables, "readings"))
    if args.archive:
        return portal.DownloadSource.of_archive(
            read_table(spark, args.archive, "reading_exports")
        )
    return portal.DownloadSource.of_portals(
        *_get_feeds_and_fetcher(spark, args, "reading")
    )


def _fetch_last_24_hours(spark: SparkSession, args: Arguments) -> DataFrame:
    period = TimeRange.trailing_day(args.as_of)
    if args.tables:
        return daily.table_source(read_table(spark, args.tables, "readings"))(period)
    feeds_df, fetcher = _get_feeds_and_fetcher(spark, args, "reading")
    return portal.fetch_period(feeds_df, period, fetcher)


def _zones(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.tables:
        return read_table(spark, args.tables, "zones")
    return portal.fetch_zones(*_get_feeds_and_fetcher(spark, args, "zone"))


def _get_feeds_and_fetcher(
    spark: SparkSession, args: Arguments, kind: str
) -> tuple[DataFrame, portal.Fetcher]:
    """Return the feeds that provide readings or zones, and a fetcher for them."""
    if args.archive:
        downloads_df = read_table(spark, args.archive, f"{kind}_exports")
        return downloads_df.select("feed_id").distinct(), portal.archive_fetcher(
            downloads_df
        )
    feeds_df = spark.read.csv(args.feeds, header=True).selectExpr(
        "bigint(feed_id) AS feed_id", f"{kind}s_url AS url"
    )
    reading_params = {"sort": args.sort, "facet": args.facet, "limit": args.limit}
    raw_params = reading_params if kind == "reading" else {"facet": args.zone_facet}
    request_params = {
        name: value for name, value in raw_params.items() if value is not None
    }
    return feeds_df.filter("url IS NOT NULL"), portal.http_fetcher(
        request_params, args.transport
    )


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's parameter defaults by name, excluding the session and tables parameters."""
    return {
        param.name: param.default
        for param in list(inspect.signature(query).parameters.values())[2:]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadtide", description="Road-traffic jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        tables: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--root", required=True, help="the storage root to write under"
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        subparser.set_defaults(tables=None)
        if tables:
            source_group.add_argument(
                "--tables", help="a folder with the tables readings and zones"
            )
        source_group.add_argument(
            "--archive",
            help="a folder with the tables reading_exports and zone_exports",
        )
        source_group.add_argument(
            "--feeds", help="a CSV file of feed_id, readings_url and zones_url"
        )
        request_group = subparser.add_argument_group("sent to the portals of --feeds")
        request_group.add_argument(
            "--sort", help="the order of readings, such as --sort=-t_1h"
        )
        request_group.add_argument(
            "--facet", action="append", help="a facet of the readings; may be repeated"
        )
        request_group.add_argument(
            "--zone-facet",
            action="append",
            help="a facet of the zones; may be repeated",
        )
        request_group.add_argument(
            "--limit",
            type=int,
            help="the most readings per request; by default there is no limit",
        )
        return subparser

    daily_parser = add_job("daily-run", _daily_run)
    maps_parser = add_job("maps", _maps)
    daily_parser.add_argument(
        "--single-file", action="store_true", help="export as one file"
    )
    maps_parser.add_argument("--title-prefix", default=maps.TITLE_PREFIX)
    daily_parser.add_argument(
        "--date", required=True, type=to_date, help="the ISO run date"
    )
    add_job("ingest", _ingest).add_argument(
        "--date", required=True, type=to_date, nargs="+", help="the ISO run dates"
    )
    for subparser in (maps_parser, add_job("lookup", _lookup)):
        subparser.add_argument(
            "--as-of",
            default=datetime.now(UTC),
            type=to_instant,
            help="an ISO time; by default now",
        )
    for subparser in (
        add_job("backfill", _backfill),
        add_job("catch-up", _catch_up),
        add_job("load", _load, tables=False),
    ):
        subparser.add_argument(
            "--first", required=True, type=to_date, help="the first run date"
        )
        subparser.add_argument(
            "--last", required=True, type=to_date, help="the last run date"
        )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--table", required=True, help="a table partitioned by year, month and day"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, help="a folder of input tables"
        )
        subparser.add_argument("--output", help="a new folder for the result")
        for param_name, default in _get_query_defaults(query).items():
            flag = f"--{param_name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type(default), {})
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
    return parser
