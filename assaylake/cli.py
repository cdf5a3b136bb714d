"""The command line: list and run jobs, set up a catalog, and search it."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from assaylake.jobs import discover_jobs
from assaylake.operators.catalog.index import FeaturizerMismatchError, SearchIndex
from assaylake.operators.catalog.setup import setup_and_verify
from assaylake.operators.chemistry.fingerprint import CircularFingerprint
from assaylake.operators.chemistry.morgan import MorganFingerprint
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.operators.search.exact import DEFAULT_NUM_RESULTS, FINGERPRINT_METRICS
from assaylake.plans.catalog import BUILT_CATALOG, BUILT_INDEX
from assaylake.session import get_session
from assaylake.sources.inputs import MissingColumnsError, read_with_schema_check
from assaylake.sources.tables import Warehouse

FEATURIZERS = {"circular": CircularFingerprint(), "morgan": MorganFingerprint()}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    try:
        result_df = options.action(get_session(options.master), options)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=60)
    except (AnalysisException, FeaturizerMismatchError, MissingColumnsError) as error:
        raise SystemExit(f"error: {error}") from error


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    if options.warehouse is None:
        return job(spark, options.data)
    if "warehouse" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables and takes no --warehouse")
    return job(spark, options.data, warehouse=options.warehouse)


def _run_setup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    atom_types_df = read_with_schema_check(spark, options.atom_types, "atom_types")
    config = FeaturizationConfig(
        atom_types_df, FEATURIZERS[options.featurizer], options.published_logp
    )
    warehouse = Warehouse(spark, options.warehouse)
    return setup_and_verify(
        warehouse, options.records, config, options.table, options.index, options.format
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    index = SearchIndex(Warehouse(spark, options.warehouse), options.index)
    if not index.exists():
        raise SystemExit(f"there is no index {options.index} in {options.warehouse}")
    search_args = options.results, options.score, options.exhaustive
    if options.bitstring is not None:
        return index.search_bitstrings(options.bitstring, *search_args)
    return index.search_structures(
        options.smiles, *search_args, FEATURIZERS[options.featurizer]
    )


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives it"
    )
    spark_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    index_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    index_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    index_parser.add_argument("--index", default=BUILT_INDEX, help="name of the index")
    index_parser.add_argument("--featurizer", choices=FEATURIZERS, default="circular")

    parser = argparse.ArgumentParser(prog="assaylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    run_parser.add_argument(
        "--warehouse", help="folder in which the job keeps its tables between runs"
    )
    run_parser.set_defaults(action=_run_job)

    setup_parser = subparsers.add_parser(
        "setup", parents=[index_parser], help="build and verify a catalog and its index"
    )
    setup_parser.add_argument(
        "--records", required=True, help="files of structure records"
    )
    setup_parser.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    setup_parser.add_argument(
        "--atom-types",
        required=True,
        help="Parquet table of masses and logP increments",
    )
    setup_parser.add_argument(
        "--table", default=BUILT_CATALOG, help="name of the catalog"
    )
    setup_parser.add_argument(
        "--published-logp", action="store_true", help="store the Wildman-Crippen logP"
    )
    setup_parser.set_defaults(action=_run_setup)

    search_parser = subparsers.add_parser(
        "search", parents=[index_parser], help="search a stored index"
    )
    query_group = search_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument("--smiles")
    query_group.add_argument("--bitstring")
    search_parser.add_argument("--results", type=int, default=DEFAULT_NUM_RESULTS)
    search_parser.add_argument(
        "--score", choices=FINGERPRINT_METRICS, default="distance"
    )
    search_parser.add_argument(
        "--exhaustive",
        action="store_true",
        help="score every compound, not only likely neighbours",
    )
    search_parser.set_defaults(action=_search)
    return parser
