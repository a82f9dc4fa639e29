"""Run a job or a named query from the command line: `python -m tasteloom --help`."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tasteloom.jobs import cluster, ingest, prepare, recommend, refresh, retrain, serve
from tasteloom.operators.profiling import describe_table, head_and_tail
from tasteloom.operators.serving import MODES
from tasteloom.plans import streams
from tasteloom.plans.index import discover_queries
from tasteloom.sources.tables import read_table, replace_table


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    folder: str = "",
) -> DataFrame:
    """Run a named query over a data folder, and write its result if an output is given."""
    query = discover_queries()[name]
    result = query(spark, data_dir, folder=folder) if folder else query(spark, data_dir)
    return replace_table(result, output) if output else result


def run_stream(spark: SparkSession, name: str, data_dir: str, folder: str) -> DataFrame:
    """Run a streaming job over newly arrived files, keeping its state in the given folder."""
    return getattr(streams, name)(spark, data_dir, folder)


def inspect_table(
    spark: SparkSession, table: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Show a table's columns and size, and its first and last rows."""
    df = read_table(spark, table)
    describe_table(df, table).drop("table_name").show(len(df.columns), truncate=False)
    return head_and_tail(df, order_by or df.columns)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tasteloom",
        epilog="A table is a Parquet path, a path ending in .csv, or jdbc:<address>#<table>.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, name_choices: Iterable[str] = ()
    ) -> Callable:
        """Add a subcommand with its required arguments; return a function to add optional ones."""
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name == "name":
                subparser.add_argument(
                    "name", choices=name_choices, metavar="name", help="%(choices)s"
                )
            elif parameter.default is parameter.empty:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, type=parameter.annotation, required=True)
        return partial(subparser.add_argument, default=argparse.SUPPRESS)

    add_command("load", ingest.load_files)
    add_command("texts", ingest.extract_texts)
    add_command("vocabulary", serve.publish_vocabulary)
    add_command("prepare", prepare.prepare)
    add_command("refresh", refresh.refresh)
    add_command("factors", recommend.save_factors)
    add_command("retrain", retrain.retrain)
    add_command("requests", recommend.recommend_to_requests)
    add_command("calls", serve.serve_calls)
    add_command("stream", run_stream, discover_queries([streams]))

    add_option = add_command("query", run_query, discover_queries())
    add_option("--output", help="table to store the result in")
    add_option("--folder", help="where a query that publishes files keeps them")

    add_option = add_command("import", ingest.import_export)
    add_option("--line-breaks", action="store_true", help="fields may span lines")
    add_option("--header-start", help="how every header line begins")

    add_option = add_command("cluster", cluster.cluster)
    add_option("--k", type=int, help="number of clusters")
    add_option("--seed", type=int)

    add_option = add_command("recommend", recommend.recommend_to_users)
    add_option("--fraction", type=float, help="share of the ratings to train on")
    add_option("--k", type=int, help="recommendations per user")

    add_option = add_command("visitor", recommend.recommend_to_visitor)
    add_option("--titles", nargs="*", help="liked titles")
    add_option("--genres", nargs="*", help="preferred genres")

    add_option = add_command("serve", serve.serve_lists)
    add_option("--mode", choices=MODES)
    add_option(
        "--cluster", type=int, help="personalize to this cluster, not the best row's"
    )

    add_option = add_command("inspect", inspect_table)
    add_option("--order-by", nargs="+", help="columns that define first and last")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    builder = SparkSession.builder.appName(f"tasteloom {job.__name__}")
    job(builder.config("spark.ui.enabled", "false").getOrCreate(), **options).show(
        truncate=60
    )
