"""Command-line interface. See ``python -m spokeflow --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.forecasting import errors
from spokeflow.forecasting.demand_model import BoostingParams
from spokeflow.forecasting.outliers import MULTIPLIER
from spokeflow.operators.rides import parse_valid_rides
from spokeflow.operators.shortages import rush_flows, top_rush_shortages
from spokeflow.plans import bronze, history, periods, refresh, reviews
from spokeflow.plans.landing_upkeep import merge_recent_months
from spokeflow.plans.monthly import STEPS, run_monthly_batch
from spokeflow.plans.training import read_runs
from spokeflow.queries.catalog import Query, all_queries
from spokeflow.session import build_session
from spokeflow.sources import tables
from spokeflow.sources.inputs import stream_deliveries
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.warehouse import Warehouse
from spokeflow.sources.workbooks import workbook_files
from spokeflow.streaming import ingest, live_tables

Args = argparse.Namespace

# Converters for CLI option values, keyed by the query parameter's type annotation.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
}
_STREAMS_REQUIRING_MASTER = {
    "silver": ingest.enrich_deliveries,
    "net-flow": live_tables.keep_net_flow_current,
    "priorities": live_tables.keep_rush_priority_current,
}
_MAX_DISPLAY_ROWS = 100


def _build_warehouse(args: Args) -> Warehouse:
    return Warehouse(build_session(args.master), args.tables, args.prefix)


def _build_landing_zone(args: Args) -> LandingZone:
    return LandingZone(build_session(args.master), args.landing)


def _read_source(args: Args) -> DataFrame:
    return build_session(args.master).read.parquet(args.source)


def _build_boosting_params(args: Args) -> BoostingParams:
    return BoostingParams(n_estimators=args.trees)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _cmd_monthly(args: Args) -> None:
    """Run the monthly batch, or resume an interrupted one."""
    stores = _build_landing_zone(args), _build_warehouse(args)
    run_monthly_batch(
        args.run_date,
        *stores,
        boosting=_build_boosting_params(args),
        stop_after=args.stop_after,
    )


def _cmd_periods(args: Args) -> None:
    """Incrementally load new period files into bronze."""
    ingest.ingest_period_files(
        _build_landing_zone(args), _build_warehouse(args), every=args.every
    )


def _cmd_periods_to_gold(args: Args) -> None:
    """Load the station master and new period files through to the gold net flow table."""
    periods.load_periods_to_gold(_build_landing_zone(args), _build_warehouse(args))
    _cmd_counts(args)


def _cmd_purge(args: Args) -> None:
    """Show the size of expired periods; with --apply, drop them from bronze."""
    stores = _build_landing_zone(args), _build_warehouse(args)
    _show(
        periods.purge_periods(*stores, args.run_date, apply=args.apply).orderBy(
            "period"
        )
    )


def _cmd_merge_files(args: Args) -> None:
    """Merge each folder's period files into a three-month file."""
    _show(
        merge_recent_months(_build_landing_zone(args), args.run_date).orderBy(
            "source_files", "folder"
        )
    )


def _cmd_workbooks(args: Args) -> None:
    """Overwrite the workbook station list with the stations in XLSX files."""
    warehouse = _build_warehouse(args)
    bronze.load_station_workbooks(
        warehouse, workbook_files(warehouse.spark, args.source)
    )


def _cmd_stations(args: Args) -> None:
    """Ingest a station master snapshot and show station counts by change status."""
    refresh.refresh_master(_build_warehouse(args), _read_source(args)).groupBy(
        "status"
    ).count().show()


def _cmd_deliver(args: Args) -> None:
    """Append OD rows to the history and refresh the net flow."""
    warehouse = _build_warehouse(args)
    station_master = warehouse.read(tables.STATION_MASTER)
    refresh.ingest_delivery(warehouse, _read_source(args), station_master, args.load)


def _cmd_reissue(args: Args) -> None:
    """Replace re-delivered files in the history and refresh the net flow."""
    warehouse = _build_warehouse(args)
    refresh.ingest_reissue(
        warehouse, _read_source(args), warehouse.read(tables.STATION_MASTER)
    )


def _cmd_merge(args: Args) -> None:
    """Upsert OD rows into the table that holds one row per OD key."""
    refresh.merge_delivery(
        _build_warehouse(args), parse_valid_rides(_read_source(args))
    )


def _cmd_expire(args: Args) -> None:
    """Drop the periods before the retention cutoff from the history."""
    _show(history.drop_expired_periods(_build_warehouse(args), args.run_date))


def _cmd_stream(args: Args) -> None:
    """Update a table by streaming OD rows from a folder of Parquet files."""
    warehouse = _build_warehouse(args)
    deliveries = stream_deliveries(warehouse.spark, args.source)
    if args.job == "unique":
        ingest.deduplicate_deliveries(deliveries, warehouse, every=args.every)
    elif args.job == "alerts":
        past_rides = parse_valid_rides(warehouse.read(tables.OD_HISTORY))
        live_tables.maintain_demand_alerts(
            deliveries, past_rides, warehouse, every=args.every
        )
    else:
        station_master = warehouse.read(tables.STATION_MASTER)
        _STREAMS_REQUIRING_MASTER[args.job](
            deliveries, station_master, warehouse, every=args.every
        )


def _cmd_priorities(args: Args) -> None:
    """Show the worst morning shortages in the stored net flow."""
    rush_df = rush_flows(_build_warehouse(args).read(tables.STATION_NET_FLOW))
    top_rush_shortages(rush_df, args.count).show(args.count, truncate=40)


def _cmd_counts(args: Args) -> None:
    """Show the row count of every stored table."""
    _show(reviews.stored_row_counts(_build_warehouse(args)))


def _cmd_audit(args: Args) -> None:
    """Show how well the stored station lists cover the rides, and the busiest unlisted origins."""
    audit_df = reviews.audit_stations(_build_warehouse(args))
    agg_exprs = F.count("*").alias("ids"), F.sum("od_rows").alias("od_rows")
    _show(audit_df.groupBy("listed_in").agg(*agg_exprs))
    _show(
        audit_df.filter("master_rows = 0 AND od_rows > 0").orderBy(
            F.desc("od_rows"), "station_id"
        )
    )


def _cmd_errors(args: Args) -> None:
    """Show the stored forecast's largest morning-rush errors, biased stations and skill scores."""
    forecast = _build_warehouse(args).read(tables.DEMAND_FORECAST)
    _show(errors.get_worst_rush_errors(forecast, args.count))
    biased = errors.compute_station_bias(forecast).filter(
        F.col("verdict").isin("over", "under")
    )
    _show(biased.orderBy(F.abs("bias").desc(), "station_id").limit(args.count))
    _show(errors.compute_model_skill(forecast).orderBy("segment"))


def _cmd_review(args: Args) -> None:
    """Retrain on the stored features without outliers, and compare the stations' errors."""
    review = reviews.review_outliers(
        _build_warehouse(args), args.multiplier, _build_boosting_params(args)
    )
    _show(review.orderBy(F.desc("mean_outflow"), "station_id"))


def _cmd_runs(args: Args) -> None:
    """Show the latest training runs with their error metrics."""
    display_cols = (
        "run_id",
        "run_name",
        "logged_at",
        "total_rows",
        "mae",
        "rmse",
        "mean_rmse",
    )
    _show(
        read_runs(_build_warehouse(args))
        .select(*display_cols)
        .orderBy("logged_at", ascending=False)
    )


def _cmd_query(args: Args) -> None:
    """Run one query over a folder of input tables."""
    query = all_queries()[args.name]
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    result = query(build_session(args.master), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _cmd_list(_: Args) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _build_option_parser(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser with a single option that subcommands can share."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(flag, **kwargs)
    return parent


def _add_query_parsers(
    parser: argparse.ArgumentParser, master: argparse.ArgumentParser
) -> None:
    data = _build_option_parser(
        "--data", required=True, help="folder of the input tables"
    )
    output = _build_option_parser(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    subparsers = parser.add_subparsers(dest="name", metavar="name", required=True)
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name, parents=[master, data, output], description=query.__doc__
        )
        for option in _get_query_options(query):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_OPTION_TYPES[option.annotation],
                default=option.default,
                help="default: %(default)s",
            )


def _build_parser() -> argparse.ArgumentParser:
    master = _build_option_parser(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    warehouse = (
        master,
        _build_option_parser("--tables", required=True, help="root of the warehouse"),
        _build_option_parser(
            "--prefix", default="", help="prefix of the three layers' namespaces"
        ),
    )
    landing = _build_option_parser(
        "--landing", required=True, help="root of the landing folders"
    )
    source = _build_option_parser(
        "--source", required=True, help="file or folder to read"
    )
    run_date = _build_option_parser(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    every = _build_option_parser(
        "--every", help='keep looking at this interval, such as "5 minutes"'
    )
    load = _build_option_parser(
        "--load", required=True, help="the delivery's name; repeating it is safe"
    )
    job = _build_option_parser(
        "job", choices=[*_STREAMS_REQUIRING_MASTER, "unique", "alerts"]
    )

    parser = argparse.ArgumentParser(prog="spokeflow")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Args], None], *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    stop_after = _build_option_parser("--stop-after", choices=STEPS)
    trees = _build_option_parser(
        "--trees", type=int, default=BoostingParams.n_estimators, help="trees per model"
    )
    count = _build_option_parser("--count", type=int, default=10)
    multiplier = _build_option_parser("--multiplier", type=float, default=MULTIPLIER)
    apply = _build_option_parser(
        "--apply", action="store_true", help="do it; by default it is only shown"
    )
    add_command(
        "monthly", _cmd_monthly, *warehouse, landing, run_date, stop_after, trees
    )
    add_command("merge-files", _cmd_merge_files, master, landing, run_date)
    add_command("periods", _cmd_periods, *warehouse, landing, every)
    add_command("periods-to-gold", _cmd_periods_to_gold, *warehouse, landing)
    add_command("purge", _cmd_purge, *warehouse, landing, run_date, apply)
    add_command("workbooks", _cmd_workbooks, *warehouse, source)
    add_command("stations", _cmd_stations, *warehouse, source)
    add_command("deliver", _cmd_deliver, *warehouse, source, load)
    add_command("reissue", _cmd_reissue, *warehouse, source)
    add_command("merge", _cmd_merge, *warehouse, source)
    add_command("expire", _cmd_expire, *warehouse, run_date)
    add_command("stream", _cmd_stream, job, *warehouse, source, every)
    add_command("priorities", _cmd_priorities, *warehouse, count)
    add_command("audit", _cmd_audit, *warehouse)
    add_command("errors", _cmd_errors, *warehouse, count)
    add_command("review", _cmd_review, *warehouse, multiplier, trees)
    add_command("counts", _cmd_counts, *warehouse)
    add_command("runs", _cmd_runs, *warehouse)
    add_command("list", _cmd_list)
    _add_query_parsers(add_command("query", _cmd_query), master)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Row counts and other reports are logged."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    args.run(args)
