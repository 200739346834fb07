"""Command-line interface. Run `python -m dosemart <command>`, or pass `dosemart/__main__.py` to spark-submit."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame

from dosemart.catalog import Job, get_all_jobs, get_job_summary
from dosemart.model import STAR_TABLES, create_table_statement, data_dictionary
from dosemart.operators.gates import GateError
from dosemart.operators.star import MissingColumnsError
from dosemart.plans.loads.analysis import ANALYSIS_TABLE
from dosemart.plans.loads.delta import compact_tables
from dosemart.plans.loads.full import (
    deliver_reports,
    refresh_with_reports,
    status_table,
)
from dosemart.plans.loads.open_data import release
from dosemart.plans.loads.repairs import repair_values
from dosemart.plans.loads.responses import (
    load_responses,
    read_whole_file_responses,
    read_jsonl_responses,
    read_parquet_responses,
)
from dosemart.plans.loads.snapshots import snapshot
from dosemart.plans.loads.staging import validate_files
from dosemart.plans.quality.changes import diff_last_reload
from dosemart.plans.quality.null_checks import PASSED, NullCheck, run_null_checks
from dosemart.plans.quality.published import audit_warehouse
from dosemart.plans.reports.cubes import PUBLISHED_REPORTS
from dosemart.session import build_session
from dosemart.sources.delimited import read_numbered_lines, read_extract
from dosemart.sources.tables import read_contract_file
from dosemart.storage.scratch import temporary_scratch
from dosemart.storage.warehouse import NoSuchTableError, Warehouse
from dosemart.streaming.boards import (
    BedBoardStream,
    FeedMonitorStream,
    PatientStatusStream,
)
from dosemart.streaming.counts import (
    DailyDosesStream,
    NetDocumentsStream,
    SupplierReportStream,
)
from dosemart.streaming.star import FactStream, StarStream

STREAMS = {
    stream.name: stream
    for stream in (
        FactStream,
        StarStream,
        SupplierReportStream,
        DailyDosesStream,
        NetDocumentsStream,
        PatientStatusStream,
        BedBoardStream,
        FeedMonitorStream,
    )
}


class UsageError(ValueError):
    """Raised when a job is given an unsupported option or an invalid setting."""


class CheckError(RuntimeError):
    """Raised when a check run by a CLI command fails."""


def parse_job_arguments(
    job: Job, settings: Sequence[str], warehouse_dir: str | None
) -> dict[str, object]:
    """Parse `name=value` strings into job keyword arguments, converting each to the type of its default."""
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise UsageError(
                f"{job.__name__} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
            )
        convert = (
            date.fromisoformat
            if isinstance(defaults[name], date)
            else type(defaults[name])
        )
        try:
            job_kwargs[name] = convert(raw_value)
        except ValueError:
            raise UsageError(
                f"{name} needs a value like {defaults[name]}, not {raw_value!r}"
            ) from None
    if warehouse_dir:
        if "output_dir" not in parameters:
            raise UsageError(
                f"{job.__name__} publishes no table; use --save to keep its result"
            )
        job_kwargs["output_dir"] = warehouse_dir
    return job_kwargs


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:34}{get_job_summary(job)}")


def _print_dictionary(options: argparse.Namespace) -> None:
    if options.sql:
        print(
            *(f"{create_table_statement(table)};" for table in STAR_TABLES), sep="\n\n"
        )
    else:
        print(json.dumps(data_dictionary(), indent=2))


def _run(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_kwargs = parse_job_arguments(job, options.set, options.warehouse)
    _output_result(
        job(build_session(options.master), options.data, **job_kwargs), options
    )


def _load(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    spark = warehouse.spark
    contract = read_contract_file(spark, options.contract) if options.contract else ()
    if options.extract:
        records = read_extract(spark, options.extract)
    elif options.state_files:
        records = validate_files(
            warehouse, read_numbered_lines(spark, options.state_files), contract
        )
    else:
        records = spark.read.parquet(options.parquet)
    if options.repair:
        records = repair_values(records)
    result = refresh_with_reports(
        warehouse, records, options.load_id, contract, options.by_month
    )
    status_table(warehouse, result).show(truncate=False)
    if result.failure:
        raise GateError(result.failure)


def _delta(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    if options.pages:
        responses = read_parquet_responses(warehouse.spark, options.pages)
    elif options.responses:
        responses = read_whole_file_responses(warehouse.spark, options.responses)
    else:
        responses = read_jsonl_responses(warehouse.spark, options.response_lines)
    result = load_responses(warehouse, responses)
    for table_name, row_count in result.added.items():
        print(f"{table_name}: {row_count} rows added")
    for file_name, response_no, reason in result.broken.toLocalIterator():
        print(
            f"broken response {response_no} in {file_name}: {reason}", file=sys.stderr
        )
    deliver_reports(warehouse)
    daily_stats = result.days.collect()
    if daily_stats and all(row.broken == row.responses for row in daily_stats):
        raise CheckError("every response is broken")


def _stream(options: argparse.Namespace) -> None:
    stream = STREAMS[options.name](_warehouse(options))
    if options.every:
        stream.follow(options.inbox, options.every).awaitTermination()
    else:
        stream.catch_up(options.inbox)


def _query(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    warehouse.register_views(warehouse.table_names())
    _output_result(warehouse.spark.sql(options.query), options)


def _report(options: argparse.Namespace) -> None:
    _output_result(PUBLISHED_REPORTS[options.name](_warehouse(options)), options)


def _snapshot(options: argparse.Namespace) -> None:
    _output_result(snapshot(_warehouse(options), options.day), options)


def _release(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    _output_result(
        release(Warehouse(warehouse.spark, options.to), warehouse.read(ANALYSIS_TABLE)),
        options,
    )


def _check_nulls(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    table = options.table
    check = NullCheck("nulls", table, tuple(options.columns), options.expected)
    (result,) = run_null_checks(
        warehouse.spark, {table: warehouse.read(table)}, [check]
    ).collect()
    if result.outcome != PASSED:
        raise CheckError(f"the null check on table {table} did not pass")
    print(f"{table}: {result.null_rows} rows hold a null, as expected")


def _audit(options: argparse.Namespace) -> None:
    _output_result(audit_warehouse(_warehouse(options)), options)


def _diff(options: argparse.Namespace) -> None:
    _output_result(diff_last_reload(_warehouse(options)), options)


def _compact(options: argparse.Namespace) -> None:
    compact_tables(_warehouse(options))


def _roll_back(options: argparse.Namespace) -> None:
    _warehouse(options).roll_back(*options.tables)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dosemart",
        description="Load, check and report on vaccination records.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        metavar="DIR",
        help="the folder of the published tables",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result as Parquet to this new folder",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="without --save, show this many rows"
    )

    def add_command(
        name: str, action, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", _list_jobs, "list the ready-made jobs")

    run_parser = add_command(
        "run", _run, "run a job over a folder of input tables", output_args
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--warehouse",
        metavar="DIR",
        help="the job's published tables; by default a scratch folder",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )

    load_parser = add_command(
        "load",
        _load,
        "replace the star tables and reports from a complete delivery",
        warehouse_args,
    )
    load_source = load_parser.add_mutually_exclusive_group(required=True)
    load_source.add_argument(
        "--extract", metavar="PATH", help="';'-separated files with one common header"
    )
    load_source.add_argument(
        "--state-files", metavar="PATH", help="';'-separated files whose headers differ"
    )
    load_source.add_argument(
        "--parquet",
        metavar="PATH",
        help="records that are already split into text columns",
    )
    load_parser.add_argument(
        "--contract",
        metavar="FILE",
        help="a JSON object whose keys are further required columns",
    )
    load_parser.add_argument(
        "--repair",
        action="store_true",
        help="first bring dates, ages, codes and labels into one form",
    )
    load_parser.add_argument(
        "--by-month",
        action="store_true",
        help="store the facts in monthly folders, for cheaper deltas",
    )
    load_parser.add_argument(
        "--load-id",
        help="a name for this load; repeat it to resume the load after a stop",
    )

    delta_parser = add_command(
        "delta",
        _delta,
        "add search responses to the star tables, and renew the reports",
        warehouse_args,
    )
    delta_source = delta_parser.add_mutually_exclusive_group(required=True)
    delta_source.add_argument(
        "--pages", metavar="PATH", help="a Parquet table of landed pages"
    )
    delta_source.add_argument(
        "--responses", metavar="PATH", help="files that hold one JSON response each"
    )
    delta_source.add_argument(
        "--response-lines",
        metavar="PATH",
        help="files that hold one JSON response per line",
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "take in the Parquet files that have arrived in a folder",
        warehouse_args,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--inbox", required=True, metavar="DIR")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '5 minutes'",
    )

    add_command(
        "sql", _query, "query the published tables by name", warehouse_args, output_args
    ).add_argument("query")
    report_parser = add_command(
        "report",
        _report,
        "answer a standing report from the published tables",
        warehouse_args,
        output_args,
    )
    report_parser.add_argument("name", choices=PUBLISHED_REPORTS)
    snapshot_parser = add_command(
        "snapshot",
        _snapshot,
        "the current records as a past weekly run saw them",
        warehouse_args,
        output_args,
    )
    snapshot_parser.add_argument("day", type=date.fromisoformat, metavar="yyyy-MM-dd")
    release_parser = add_command(
        "release",
        _release,
        "write the published analysis table as downloads",
        warehouse_args,
        output_args,
    )
    release_parser.add_argument(
        "--to",
        required=True,
        metavar="DIR",
        help="where the folder open_data is replaced",
    )
    nulls_parser = add_command(
        "check-nulls",
        _check_nulls,
        "count a table's rows with a null in any of some columns",
        warehouse_args,
    )
    nulls_parser.add_argument("table")
    nulls_parser.add_argument("columns", nargs="*", metavar="column")
    nulls_parser.add_argument(
        "--expected",
        type=int,
        default=0,
        metavar="ROWS",
        help="the count that passes; by default 0",
    )
    add_command(
        "audit",
        _audit,
        "check the nulls, repeats and keys of the published tables",
        warehouse_args,
        output_args,
    )
    add_command(
        "diff",
        _diff,
        "compare the star tables with the versions that they replaced",
        warehouse_args,
        output_args,
    )
    add_command(
        "compact",
        _compact,
        "merge the small files that many deltas leave",
        warehouse_args,
    )
    rollback_parser = add_command(
        "rollback",
        _roll_back,
        "swap tables with the versions that they replaced",
        warehouse_args,
    )
    rollback_parser.add_argument("tables", nargs="+", metavar="table")
    dictionary_parser = add_command(
        "dictionary", _print_dictionary, "describe the star tables"
    )
    dictionary_parser.add_argument(
        "--sql", action="store_true", help="as CREATE TABLE statements instead of JSON"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for rejected input, a failed check or an invalid request, else 0."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _parser().parse_args(argv)
    needs_spark = options.action not in (_list_jobs, _print_dictionary)
    try:
        with (
            temporary_scratch(build_session(options.master))
            if needs_spark
            else nullcontext()
        ):
            options.action(options)
    except (
        CheckError,
        GateError,
        MissingColumnsError,
        NoSuchTableError,
        UsageError,
    ) as error:
        print(f"dosemart: {error}", file=sys.stderr)
        return 1
    return 0
