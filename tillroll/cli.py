"""Clean retail transactions, publish silver and gold tables, and report on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import schemas
from tillroll.incremental.compaction import TARGET_FILE_BYTES, compact_silver
from tillroll.jobs import JOBS, Job
from tillroll.plans.analyst import register_published_tables, validate_gold
from tillroll.plans.bronze import DECLARED_SCHEMAS
from tillroll.plans.erasure import erase_customers
from tillroll.plans.refresh import (
    refresh_from_feeds,
    refresh_from_workbooks,
    summarize_outputs,
)
from tillroll.plans.silver import SILVER_TABLE
from tillroll.reports.published import build_dashboard_metrics
from tillroll.rules import DEFAULT_RULES, CleaningRules, load_rules
from tillroll.session import session_builder
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_catalog, read_feeds, read_uploads
from tillroll.sources.workbooks import read_workbook_files

SUCCESS, STALE_TABLES, BAD_INPUT = 0, 1, 2

# argparse keyword arguments for each supported job parameter type.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    Collection[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}

log = logging.getLogger("tillroll")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = {"spark.log.level": "ERROR", **dict(options.conf)}
    spark = session_builder().config(map=spark_conf).getOrCreate()
    try:
        return options.command(spark, options)
    except (AnalysisException, LookupError, OSError, ValueError) as error:
        log.error("%s", error)
        return BAD_INPUT


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild bronze, silver, gold and the CSV export from workbooks."""
    uploads_df = _read_uploads(spark, options)
    source_schemas = None if options.infer_columns else DECLARED_SCHEMAS
    outputs = refresh_from_workbooks(
        uploads_df, _warehouse(spark, options), _rules(options), source_schemas
    )
    return _output_result(summarize_outputs(outputs), options)


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild silver and gold from feeds that have landed as Parquet."""
    feeds = read_feeds(spark, options.data_dir)
    catalog_df = read_catalog(spark, options.data_dir)
    warehouse = _warehouse(spark, options)
    tables = refresh_from_feeds(
        feeds, catalog_df, warehouse, _rules(options), options.run_id
    )
    return _output_result(summarize_outputs(tables), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a Spark SQL statement over the published tables."""
    warehouse = _warehouse(spark, options)
    register_published_tables(warehouse)
    return _output_result(warehouse.sql(options.statement), options)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile the published gold tables against silver and show mismatched groups."""
    warehouse = _warehouse(spark, options)
    register_published_tables(warehouse)
    mismatches_df = validate_gold(warehouse).filter(col("status") != "ok")
    if mismatches_df.isEmpty():
        log.info("the gold tables agree with silver")
        return SUCCESS
    _output_result(mismatches_df, options)
    return STALE_TABLES


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the metrics for all dashboard pages from the published gold tables."""
    return _output_result(
        build_dashboard_metrics(spark, options.output_dir, options.data_dir), options
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Erase the specified customers' PII from all published outputs."""
    silver_df = erase_customers(
        _warehouse(spark, options), spark.read.parquet(options.requests)
    )
    return _output_result(summarize_outputs({SILVER_TABLE: silver_df}), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact the small files of an incrementally loaded silver table."""
    return _output_result(
        compact_silver(spark, options.table_dir, options.target_bytes), options
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one report, audit, model, incremental load or stream."""
    job = JOBS[options.job]
    job_kwargs = {name: vars(options)[name] for name in _get_job_parameters(job)}
    return _output_result(job(spark, **job_kwargs), options)


def _read_uploads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    sources = (schemas.FEED_A, schemas.FEED_B, schemas.PRODUCTS)
    paths = {
        source: vars(options)[source] for source in sources if vars(options)[source]
    }
    if options.data_dir and not paths:
        return read_uploads(spark, options.data_dir)
    if options.products and (options.feed_a or options.feed_b) and not options.data_dir:
        return read_workbook_files(spark, paths)
    raise ValueError(
        "give either --data-dir, or --products with --feed-a, --feed-b or both"
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    partitioning = {SILVER_TABLE: vars(options).get("partition_by") or ()}
    return Warehouse(
        spark, options.output_dir, options.namespace, options.format, partitioning
    )


def _rules(options: argparse.Namespace) -> CleaningRules:
    return load_rules(options.rules) if options.rules else DEFAULT_RULES


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
        log.info("saved the result in %s", options.save)
    else:
        result_df.show(options.rows, truncate=False)
    return SUCCESS


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.annotation in _OPTION_TYPES
    }


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh = _add_command(subparsers, "refresh", _refresh)
    refresh.add_argument("--data-dir", help="folder with the uploads table")
    refresh.add_argument(
        "--feed-a", metavar="PATH", help="workbooks of the first system"
    )
    refresh.add_argument(
        "--feed-b", metavar="PATH", help="workbooks of the second system"
    )
    refresh.add_argument("--products", metavar="PATH", help="product workbooks")
    refresh.add_argument(
        "--infer-columns", action="store_true", help="use the files' own columns"
    )

    publish = _add_command(subparsers, "publish", _publish)
    publish.add_argument(
        "--data-dir", required=True, help="folder with the feeds and the catalog"
    )
    publish.add_argument(
        "--run-id", help="a restart with the same id keeps the finished tables"
    )

    sql = _add_command(subparsers, "sql", _sql)
    sql.add_argument("statement")
    validate = _add_command(subparsers, "validate", _validate)
    erase = _add_command(subparsers, "erase", _erase)
    erase.add_argument(
        "--requests", required=True, help="Parquet table with an email column"
    )

    dashboard = _add_command(subparsers, "dashboard", _dashboard)
    dashboard.add_argument(
        "--output-dir", required=True, help="folder of the published tables"
    )
    dashboard.add_argument(
        "--data-dir", required=True, help="folder with the city directory"
    )

    compact = _add_command(subparsers, "compact", _compact)
    compact.add_argument(
        "--table-dir", required=True, help="folder of the silver table"
    )
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="per file"
    )

    for command in (refresh, publish, sql, validate, erase):
        command.add_argument(
            "--output-dir", required=True, help="folder of the published tables"
        )
        command.add_argument("--namespace", help="their database in the catalog")
        command.add_argument(
            "--format", default="parquet", help="their Spark data source"
        )
    for command in (refresh, publish):
        command.add_argument("--rules", metavar="FILE", help="cleaning rules in TOML")
        command.add_argument(
            "--partition-by", nargs="+", metavar="COLUMN", help="for silver"
        )

    run = subparsers.add_parser("run", help=_get_docstring_summary(_run))
    job_subparsers = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(
            _add_command(job_subparsers, name, _run, _get_docstring_summary(job)), job
        )
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, summary: str | None = None
) -> argparse.ArgumentParser:
    summary = summary or _get_docstring_summary(handler)
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    parser.set_defaults(command=handler)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, param in _get_job_parameters(job).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=param.default,
            required=param.default is inspect.Parameter.empty,
            **_OPTION_TYPES[param.annotation],
        )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]
