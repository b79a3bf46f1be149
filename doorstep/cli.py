"""Command-line interface with one subcommand per job. Paths may be any URI that Spark supports."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.jobs import (
    analysis,
    cleaning,
    drill,
    ingest,
    modelling,
    reporting,
    validation,
)
from doorstep.jobs.merging import DeliveryStore, KpiTable
from doorstep.jobs.refresh import CleanedStore
from doorstep.models.eta import (
    BoostingParams,
    EtaModel,
    score_scans,
    filter_usable_records,
)
from doorstep.operators.labels import build_default_aliases
from doorstep.operators.touring import plan_tours
from doorstep.plans.catalogue import get_named_queries
from doorstep.schema import (
    DELIVERIES_SCHEMA,
    SCANS_SCHEMA,
    STOPS_SCHEMA,
    ZONE_ALIASES_SCHEMA,
)
from doorstep.session import get_session
from doorstep.sources import files
from doorstep.sources.feed import stream_scans
from doorstep.sources.tables import table_path, write_table
from doorstep.streaming import deliveries, monitors, outcomes
from doorstep.streaming.ingest import ingest_exports
from doorstep.streaming.runner import LiveTable

Options = argparse.Namespace

_ARGUMENTS = {
    "exports": {"help": "folder of raw CSV exports"},
    "records": {"help": "Parquet table of delivery records with row_seq"},
    "table": {"help": "Parquet table in the analysts' nine columns"},
    "feed": {"help": "folder of Parquet files with scanner messages"},
    "stops": {"help": "Parquet table of row_seq, van_id, route_date, x_m and y_m"},
    "model": {"help": "folder of a model that 'train' saved"},
    "output": {"help": "folder for the results"},
    "name": {"help": "the query, as 'queries' lists it", "metavar": "name"},
    "data": {"help": "folder that holds the tables as <table>.parquet"},
    "--aliases": {
        "help": "Parquet table of zone spellings (default: the built-in ones)"
    },
    "--labels-first": {
        "help": "standardise zones before judging outliers",
        "action": "store_true",
    },
    "--by-header": {
        "help": "match columns by each file's header and allow quoted line breaks",
        "action": "store_true",
    },
    "--batches": {
        "help": "number of batches to cut the backlog into",
        "type": int,
        "default": 8,
    },
    "--trees": {
        "help": "number of boosted trees",
        "type": int,
        "default": BoostingParams.trees,
    },
    "--history": {
        "help": "Parquet table of delivery records to merge before the scans"
    },
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--max-files": {"help": "the most files to take into one batch", "type": int},
    "--save": {
        "help": "write the result as a new Parquet table here instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show its main result. Return exit status 1 for invalid input."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        result = options.run(get_session(f"doorstep {options.command}"), options)
    except files.InputError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, LiveTable):
        result = result.when_caught_up()
    if result is not None:
        result.show(50, truncate=40)
    return 0


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV exports into the table 'deliveries.parquet' and quarantine unreadable lines."""
    if options.by_header:
        return ingest.load_by_header(spark, options.exports, options.output).refused
    loaded = ingest.run(spark, options.exports, options.output)
    write_table(ingest.in_file_order(loaded), table_path(options.output, "deliveries"))
    return loaded.ledger


def _clean(spark: SparkSession, options: Options) -> DataFrame:
    """Clean CSV exports and write quality reports and zone features."""
    job = cleaning.run_by_header if options.by_header else cleaning.run
    aliases = _aliases(spark, options)
    return job(
        spark, options.exports, options.output, aliases, options.labels_first
    ).audit


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Clean CSV exports and compute KPIs, statistics and chart tables."""
    return reporting.run(
        spark, options.exports, options.output, _aliases(spark, options)
    )


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Merge scans into the stored cleaned table; the first run requires --history."""
    scans = _read(spark, options.feed, SCANS_SCHEMA)
    store = CleanedStore(spark, options.output, _aliases(spark, options))
    if options.history:
        store.start(_read(spark, options.history, DELIVERIES_SCHEMA))
    store.refresh(scans)
    return store.read().groupBy("change_kind").count()


def _route(spark: SparkSession, options: Options) -> DataFrame:
    """Plan a short round trip per van and day from stop coordinates and write the table 'tours'."""
    return write_table(
        plan_tours(_read(spark, options.stops, STOPS_SCHEMA)), f"{options.output}/tours"
    )


def _fill_outcomes(spark: SparkSession, options: Options) -> DataFrame:
    """Fill missing outcomes in a backlog of scans whose files may be out of order."""
    return outcomes.fill_backlog_outcomes(
        _read(spark, options.feed, SCANS_SCHEMA), options.output, options.batches
    )


def _model(spark: SparkSession, options: Options) -> DataFrame:
    """Cluster zones, evaluate the duration model and route the busiest van-day."""
    tables = modelling.run(
        spark, options.exports, options.output, BoostingParams(options.trees)
    )
    return tables["eta_metrics"]


def _extract(spark: SparkSession, options: Options) -> DataFrame:
    """Clean loaded records into the table 'analysis_deliveries.parquet' that 'analyze' reads."""
    records = _records(spark, options)
    aliases = _aliases(spark, options)
    return cleaning.write_analysis_table(records, aliases, options.output)


def _analyze(spark: SparkSession, options: Options) -> DataFrame:
    """Write summary statistics and chart tables."""
    analysis.run(spark, options.table, options.output)
    return analysis.read_summary(spark, options.output)


def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Validate records against the schema's ranges and store invalid ones separately."""
    validated = validation.run(_records(spark, options), options.output)
    return validated.failing.groupBy("broken_rules").count()


def _inject_defects(spark: SparkSession, options: Options) -> DataFrame:
    """Write the CSV export 'damaged' with known defects, for testing the cleaning job."""
    return (
        drill.run(_records(spark, options), options.output).groupBy("defects").count()
    )


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train the duration model on all usable records and save it."""
    model = EtaModel.fit(
        filter_usable_records(_records(spark, options)), BoostingParams(options.trees)
    )
    model.save(options.output)
    return model.importances()


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Predict arrival times with a saved duration model and write the table 'predictions'."""
    scored = score_scans(
        _load_model(spark, options), _read(spark, options.feed, SCANS_SCHEMA)
    )
    return write_table(scored, f"{options.output}/predictions")


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge scans into the stored current deliveries and refresh the daily KPIs."""
    store = DeliveryStore(spark, options.output)
    scans = _read(spark, options.feed, SCANS_SCHEMA)
    if options.history:
        store.merge_history(_read(spark, options.history, DELIVERIES_SCHEMA))
    store.merge_scans(scans)
    kpis = KpiTable(store.current, f"{options.output}/daily_kpis")
    kpis.refresh()
    return kpis.read()


def _watch_exports(spark: SparkSession, options: Options) -> LiveTable:
    """Load CSV exports as they land."""
    return ingest_exports(
        spark, options.exports, options.output, options.every, options.max_files
    )


def _make_watch_command(
    job: Callable[..., LiveTable], *loaders: Callable[[SparkSession, Options], object]
):
    """Build a command that runs ``job`` on the scan stream and the inputs from ``loaders``."""

    def command(spark: SparkSession, options: Options) -> LiveTable:
        scans = stream_scans(spark, options.feed, options.max_files)
        inputs = [load(spark, options) for load in loaders]
        return job(scans, *inputs, options.output, options.every)

    command.__doc__ = job.__doc__.splitlines()[0].replace("``", "'")
    return command


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run one of the named queries."""
    files.require_non_empty_input(spark, options.data, "tables")
    result = get_named_queries()[options.name](spark, options.data)
    if options.save is None:
        return result
    result.write.parquet(options.save)
    return None


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    files.require_non_empty_input(spark, path, "table")
    return spark.read.schema(schema).parquet(path)


def _aliases(spark: SparkSession, options: Options) -> DataFrame:
    if options.aliases is None:
        return build_default_aliases(spark)
    return _read(spark, options.aliases, ZONE_ALIASES_SCHEMA)


def _records(spark: SparkSession, options: Options) -> DataFrame:
    return _read(spark, options.records, DELIVERIES_SCHEMA)


def _load_model(spark: SparkSession, options: Options) -> EtaModel:
    return EtaModel.load(spark, options.model)


def _build_parser() -> argparse.ArgumentParser:
    streaming_args = "output --every --max-files"
    commands = {
        "ingest": (_ingest, "exports output --by-header"),
        "clean": (_clean, "exports output --aliases --labels-first --by-header"),
        "report": (_report, "exports output --aliases"),
        "model": (_model, "exports output --trees"),
        "extract": (_extract, "records output --aliases"),
        "analyze": (_analyze, "table output"),
        "validate": (_validate, "records output"),
        "damage": (_inject_defects, "records output"),
        "train": (_train, "records output --trees"),
        "score": (_score, "feed model output"),
        "merge": (_merge, "feed output --history"),
        "refresh": (_run_refresh, "feed output --history --aliases"),
        "route": (_route, "stops output"),
        "fill-outcomes": (_fill_outcomes, "feed output --batches"),
        "watch-exports": (_watch_exports, f"exports {streaming_args}"),
        "watch-latest": (
            _make_watch_command(deliveries.latest_deliveries, _aliases),
            f"feed {streaming_args} --aliases",
        ),
        "watch-kpis": (
            _make_watch_command(deliveries.zone_hour_kpis, _aliases),
            f"feed {streaming_args} --aliases",
        ),
        "watch-outcomes": (
            _make_watch_command(outcomes.filled_outcomes),
            f"feed {streaming_args}",
        ),
        "watch-alerts": (
            _make_watch_command(monitors.outlier_alerts, _records, _aliases),
            f"feed records {streaming_args} --aliases",
        ),
        "watch-quality": (
            _make_watch_command(monitors.feed_quality),
            f"feed {streaming_args}",
        ),
        "watch-costs": (
            _make_watch_command(monitors.cost_trend),
            f"feed {streaming_args}",
        ),
        "watch-eta": (
            _make_watch_command(monitors.eta_error, _load_model),
            f"feed model {streaming_args}",
        ),
        "query": (_query, "name data --save"),
    }
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            choices = (
                {"choices": list(get_named_queries())} if arg_name == "name" else {}
            )
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name], **choices)
    return parser
