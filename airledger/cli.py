"""Command-line interface with one subcommand per job. Exits with a non-zero status if the job fails."""

import argparse
import datetime
import logging
import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import AirledgerError, ValidationError
from airledger.forecasting.series import Horizon
from airledger.operators.quality import build_constraint_report
from airledger.plans import (
    analysis_report,
    batches,
    bronze,
    catalog,
    code_lists,
    corrections,
    delay_regression,
    deliveries,
    gold,
    incremental_layers,
    kpi_updates,
    layers,
    quarantine,
    relational,
    silver,
    traffic_forecast,
)
from airledger.runtime import checkpoint, materialize_to_parquet
from airledger.schemas import DELIVERY_LINES, SOURCES, to_ddl
from airledger.sources.csv import CsvLines
from airledger.sources.export import export_by_arrival_delay
from airledger.sources.jdbc import Database
from airledger.sources.lake import Lake
from airledger.streaming import corrected_kpis, daily, ingest, reports
from airledger.streaming.runner import read_reports

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "AIRLEDGER_DB_PASSWORD"

# Stream name -> (streaming job, whether it needs the code lists).
_STREAMS = {
    "daily-kpis": (daily.track_daily_kpis, False),
    "corrected-kpis": (corrected_kpis.track_corrected_kpis, False),
    "drop-resends": (reports.deduplicate_reports, False),
    "worst-arrivals": (reports.track_worst_arrivals, False),
    "enrichment": (reports.enrich_reports, True),
    "quality": (daily.monitor_quality, True),
}

_OPTIONS = {
    "--source": {"required": True, "help": "folder of the CSV files"},
    "--reports": {"required": True, "help": "Parquet folder of flight reports"},
    "--inbox": {"required": True, "help": "Parquet table of the deliveries' lines"},
    "--series": {
        "required": True,
        "help": "Parquet table of ds, y and the columns that name a series",
    },
    "--target": {
        "required": True,
        "help": "folder in which the export gets a folder of its own",
    },
    "--start": {
        "action": "store_true",
        "help": "start afresh from the first load of Bronze; needed the first time",
    },
    "--by-year": {
        "action": "store_true",
        "help": "keep the same month of different years apart",
    },
    "--jdbc-url": {
        "required": True,
        "help": f"the database; its password is read from {PASSWORD_ENV_VAR}",
    },
    "--user": {"help": "the database user"},
    "--cutoff": {
        "type": datetime.date.fromisoformat,
        "default": Horizon().cutoff,
        "help": "last month to train on",
    },
    "--every": {
        "help": 'keep running, with a batch every such time ("1 minute"); default: catch up and stop'
    },
    "--layer": {
        "default": gold.LAYER,
        "help": "the layer in which unqualified table names are looked up",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows of the answer to print",
    },
    "stream": {"choices": _STREAMS},
    "query": {"help": "the SQL text"},
}


def _get_database(lake: Lake, options: Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        lake.spark,
        options.jdbc_url,
        {key: value for key, value in credentials.items() if value},
    )


def _read_reports(lake: Lake, options: Namespace) -> DataFrame:
    return lake.spark.read.parquet(options.reports)


def _read_initial_load(lake: Lake) -> DataFrame:
    return lake.read(batches.BATCHED_FLIGHTS).filter("batch_no IS NULL")


def _run_bronze(lake: Lake, options: Namespace) -> None:
    """Ingest the CSV files into the Bronze tables."""
    bronze.run_bronze(lake, options.source)


def _ingest_code_lists(lake: Lake, options: Namespace) -> None:
    """Ingest only the airline and airport code lists."""
    bronze.ingest_code_lists(lake, options.source)


def _replace_code_lists(lake: Lake, options: Namespace) -> None:
    """Replace the code lists, rebuild Gold, and print how many codes and flights changed."""
    code_lists.replace_code_lists(lake, options.source).groupBy(
        "table_name", "change"
    ).agg({"iata_code": "count", "affected_flights": "sum"}).show()


def _repair_codes(lake: Lake, _options: Namespace) -> None:
    """Map five-digit airport codes to IATA codes and save the repaired flights."""
    code_lists.repair_airport_codes(lake)


def _run_silver(lake: Lake, options: Namespace) -> None:
    """Rebuild the KPI tables from Bronze."""
    silver.run_silver(lake, options.by_year)


def _run_gold(lake: Lake, _options: Namespace) -> None:
    """Rebuild the Gold table of flights enriched with airline and airport names."""
    gold.run_gold(lake)


def _run_all_layers(lake: Lake, options: Namespace) -> None:
    """Run Bronze, Silver and Gold, and print the control totals."""
    layers.run_all_layers(lake, options.source).show(truncate=False)


def _update_layers(lake: Lake, options: Namespace) -> None:
    """Propagate late-arriving reports and corrections through Bronze, Silver and Gold."""
    incremental_layers.update_layers(lake, _read_reports(lake, options))


def _reconcile(lake: Lake, _options: Namespace) -> None:
    """Print monthly flight counts for each layer."""
    layers.reconcile(lake).orderBy("month").show(100)


def _append_batches(lake: Lake, options: Namespace) -> None:
    """Append report batches to Bronze flights, skipping batches that are already loaded."""
    batches.append_batches(lake, _read_reports(lake, options))


def _merge_kpis(lake: Lake, options: Namespace) -> None:
    """Incrementally update the KPI tables from stored state and report batches."""
    if options.start:
        kpi_updates.initialize_state(lake, _read_initial_load(lake))
    kpi_updates.merge_batches(lake, _read_reports(lake, options))


def _merge_corrections(lake: Lake, options: Namespace) -> None:
    """Upsert reports into the current flights table."""
    if options.start:
        corrections.initialize_target(lake, _read_initial_load(lake))
    corrections.upsert_reports(lake, _read_reports(lake, options))


def _check_constraints(lake: Lake, _options: Namespace) -> None:
    """Validate Bronze against the relational constraints, print the report, and fail on any violation."""
    report = checkpoint(
        build_constraint_report(
            **{name: lake.read(table) for name, table in bronze.TABLES.items()}
        )
    )
    report.show(100, truncate=False)
    if failed_rule_count := report.filter("violations > 0").count():
        raise ValidationError(f"{failed_rule_count} rules are broken")


def _quarantine(lake: Lake, _options: Namespace) -> None:
    """Split Bronze flights into clean and quarantined records."""
    quarantine.run_quarantine(lake)


def _load_deliveries(lake: Lake, options: Namespace) -> None:
    """Load each inbox delivery atomically, and print counts by load status and rejection reason."""
    inbox = CsvLines.of(
        lake.spark.read.schema(to_ddl(DELIVERY_LINES)).parquet(options.inbox)
    )
    deliveries.load_deliveries(lake, inbox).groupBy("loaded", "reason").count().show()


def _export(lake: Lake, options: Namespace) -> None:
    """Export Bronze flights to files sorted by descending arrival delay."""
    log.info(
        "exported to %s",
        export_by_arrival_delay(lake.read(bronze.FLIGHTS), options.target),
    )


def _rebuild_relational_copy(lake: Lake, options: Namespace) -> None:
    """Recreate the relational copy from the CSV files."""
    relational.load_relational(_get_database(lake, options), options.source, lake)


def _run_report(lake: Lake, _options: Namespace) -> None:
    """Run the analysis report on the lake and save the results."""
    analysis_report.run_analysis_report(lake)


def _run_relational_report(lake: Lake, options: Namespace) -> None:
    """Run the analysis report on the relational copy, reading each table once, and save the results."""
    database = _get_database(lake, options)
    analysis_report.run_analysis_report(
        lake,
        {
            name: materialize_to_parquet(relational.read_copy(database, name))
            for name in SOURCES
        },
    )


def _run_regression(lake: Lake, _options: Namespace) -> None:
    """Fit and save the delay regression, and print its coefficients."""
    delay_regression.run_delay_regression(lake)["delay_coefficients"].orderBy(
        "term"
    ).show()


def _forecast(lake: Lake, options: Namespace) -> None:
    """Forecast national traffic, save the results, and print the selected models."""
    traffic_forecast.run_traffic_forecast(lake, Horizon(options.cutoff))[
        "traffic_models"
    ].show(truncate=False)


def _forecast_series(lake: Lake, options: Namespace) -> None:
    """Forecast multiple monthly series, save the results, and print series counts by best model."""
    series_df = lake.spark.read.parquet(options.series)
    forecast_df = traffic_forecast.run_series_forecast(
        lake, series_df, Horizon(options.cutoff)
    )
    forecast_df.filter("best AND step = 1").groupBy("model").count().show()


def _register_catalog(lake: Lake, _options: Namespace) -> None:
    """Register and list every namespace and table in the lake."""
    catalog_df = checkpoint(
        catalog.list_catalog(catalog.reopen_lake(lake.spark, lake.root, lake.prefix))
    )
    catalog_df.orderBy("namespace", "table_name").show(
        catalog_df.count(), truncate=False
    )


def _run_sql(lake: Lake, options: Namespace) -> None:
    """Run a SQL query against the lake's tables and print the result."""
    lake = catalog.reopen_lake(lake.spark, lake.root, lake.prefix)
    lake.sql(options.query, lake.namespace(options.layer)).show(
        options.rows, truncate=False
    )


def _watch(lake: Lake, options: Namespace) -> None:
    """Ingest flight CSV files as they arrive in a landing folder."""
    ingest.ingest_landing_folder(lake, options.source, options.every).awaitTermination()


def _run_stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job that updates a table from incoming reports."""
    job, needs_code_lists = _STREAMS[options.stream]
    code_lists = map(
        lake.read, (bronze.AIRLINES, bronze.AIRPORTS) if needs_code_lists else ()
    )
    job(
        lake,
        read_reports(lake.spark, options.reports),
        *code_lists,
        every=options.every,
    ).awaitTermination()


_COMMANDS = {
    "bronze": (_run_bronze, "--source"),
    "code-lists": (_ingest_code_lists, "--source"),
    "new-edition": (_replace_code_lists, "--source"),
    "repair-codes": (_repair_codes,),
    "silver": (_run_silver, "--by-year"),
    "gold": (_run_gold,),
    "all-layers": (_run_all_layers, "--source"),
    "update-layers": (_update_layers, "--reports"),
    "reconcile": (_reconcile,),
    "append": (_append_batches, "--reports"),
    "merge-kpis": (_merge_kpis, "--reports", "--start"),
    "corrections": (_merge_corrections, "--reports", "--start"),
    "check": (_check_constraints,),
    "quarantine": (_quarantine,),
    "deliveries": (_load_deliveries, "--inbox"),
    "export": (_export, "--target"),
    "relational": (_rebuild_relational_copy, "--source", "--jdbc-url", "--user"),
    "report": (_run_report,),
    "relational-report": (_run_relational_report, "--jdbc-url", "--user"),
    "regression": (_run_regression,),
    "forecast": (_forecast, "--cutoff"),
    "forecast-series": (_forecast_series, "--series", "--cutoff"),
    "catalog": (_register_catalog,),
    "sql": (_run_sql, "query", "--layer", "--rows"),
    "watch": (_watch, "--source", "--every"),
    "stream": (_run_stream, "stream", "--reports", "--every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airledger", description="Flight operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--lake", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--prefix",
            default="flights",
            help="start of the names of the catalog namespaces",
        )
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in the Spark session configured by ``spark-submit``, or in a local session."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("airledger").getOrCreate()
    try:
        options.run(Lake(spark, options.lake, options.prefix), options)
    except AirledgerError as error:
        log.error("%s", error)
        return 1
    return 0
