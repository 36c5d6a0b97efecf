"""Command-line interface. Expected errors, such as a failed quality gate or a key not found, exit with status 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from keyfold.errors import KeyfoldError
from keyfold.incremental.lookup import IncrementalLookup
from keyfold.jobs.catalog import JOBS
from keyfold.plans.config import Paths, load_config
from keyfold.plans.nightly import Outcome, Refresh, full_run, run_and_log
from keyfold.plans.serve import roll_back
from keyfold.plans.workspace import Workspace
from keyfold.run import Tables
from keyfold.serving.conform import conform_to_serving
from keyfold.serving.database import ServingDatabase, table_name
from keyfold.serving.reads import lookup_json, point_lookup, secondary_lookup
from keyfold.session import build_session
from keyfold.shop import CONFIG_DIR
from keyfold.shop.mergeable import ORDER_DOMAINS
from keyfold.sources.sqlite import SqliteConnector
from keyfold.sources.tables import read_tables
from keyfold.streaming.catalog import STREAMS, StreamSetup


class Commands:
    """CLI subcommands, one per public method. Each method's docstring is used as its help text."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        bundled_configs = {"shop": CONFIG_DIR / "shop.toml"}
        config = load_config(
            *(bundled_configs.get(name, name) for name in options.config or ["shop"])
        )
        self.config = (
            replace(config, paths=Paths.under(options.root)) if options.root else config
        )
        self.division = config.division(options.division or config.refresh[0])
        self.night = config.run(
            options.run_date or datetime.now(UTC).date(), options.label or ""
        )

    def run(self) -> None:
        """Load the CSV sources, then check, build and publish every configured division."""
        for outcome in full_run(
            self._spark, self.config, self.night.run_date, self.options.label
        ):
            _print_build_result(outcome)

    def load(self) -> None:
        """Overwrite the raw tables from the CSV sources and report row counts."""
        raw_store = self._workspace.raw()
        raw_store.load_folders(self.config.sources, self.config.paths.csv)
        raw_store.report(self.config.sources).show(
            len(self.config.sources), truncate=False
        )

    def preflight(self) -> None:
        """Check a division's queries against its declarations, without reading rows."""
        Refresh(self._workspace, self.division, self.night).preflight(self._sources)
        print(f"{self.division.name}: preflight passed")

    def build(self) -> None:
        """Overwrite a division's domain tables and, if the quality gate passes, its lookup table."""
        row_count = Refresh(self._workspace, self.division, self.night).build(
            self._sources
        )
        print(f"{self.division.name}: built {row_count} rows")

    def serve(self) -> None:
        """Publish a division's built lookup table, or resume an interrupted publish."""
        result = Refresh(self._workspace, self.division, self.night).serve()
        print(f"{self.division.name}: serving {result.served_rows} rows")

    def refresh(self) -> None:
        """Run preflight, build and serve with one retry each, and record the result in the division's run log."""
        delay = self.options.retry_seconds
        outcome = run_and_log(
            self._workspace,
            self.division,
            self._sources,
            self.night,
            retry_seconds=delay,
        )
        if outcome.error:
            raise outcome.error
        _print_build_result(outcome)

    def lookup(self) -> None:
        """Print the live row for a key as JSON. With --by, print all rows matching a secondary key."""
        column = self.options.by or self.division.key
        value = self.options.value
        found = False
        for document in self._documents(column, value):
            found = True
            print(document)
        if not found:
            raise KeyfoldError(f"no row has {column} = {value!r}")

    def generations(self) -> None:
        """List the live table and its backups."""
        for name, version in self._workspace.live(self.division).generations().items():
            print(
                f"{name}\t{version.facts.get('run_id', 'empty')}\t{version.rows} rows"
            )

    def rollback(self) -> None:
        """Roll back to the previous generation, including in the serving database if one is configured."""
        restored = roll_back(self._workspace, self.division)
        print(f"{self.division.name}: run {restored.facts['run_id']} is live again")

    def expired(self) -> None:
        """List directories that are no longer referenced by any table and can be deleted."""
        for folder in self._workspace.expired_folders(self.config):
            print(folder)

    def merge(self) -> None:
        """Incrementally update an order lookup table to the run date, using rows landed since its last run."""
        lookup = IncrementalLookup(
            self._spark, self.options.table, self.division, ORDER_DOMAINS
        )
        lookup.advance_to(self.night, self._sources)
        if self.options.publish:
            serving_df = conform_to_serving(lookup.read(), self.division.serving.types)
            self._workspace.live(self.division).publish(
                serving_df, self.night, self.division.min_rows
            )
        print(f"{self.options.table} is up to date for {self.night.run_date}")

    def stream(self) -> None:
        """Update a table by streaming the Parquet files that arrive under --tables."""
        setup = StreamSetup(
            self._spark,
            self.config,
            self.night,
            self.options.tables,
            self.options.table,
        )
        table, stream = STREAMS[self.options.name](setup)
        if self.options.every:
            table.start(stream, processingTime=self.options.every).awaitTermination()
        else:
            table.catch_up(stream)

    def job(self) -> None:
        """Run a built-in job on --tables, and preview the result or write it in full to --output."""
        job = JOBS[self.options.name]
        run_kwargs = (
            {"run": self.night, "run_date": self.night.run_date}
            if self.options.run_date
            else {}
        )
        job_kwargs = {
            name: value
            for name, value in run_kwargs.items()
            if name in inspect.signature(job).parameters
        }
        result_df = job(self._spark, self.options.tables, **job_kwargs)
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=40)

    def jobs(self) -> None:
        """List the built-in jobs."""
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")

    def _documents(self, column: str, value: str) -> Iterator[str]:
        """Fetch JSON rows from the serving database if configured, else the live table. SQLite does not need Spark."""
        url = self.division.serving.database_url or ""
        if url.startswith(SqliteConnector.SCHEME):
            return SqliteConnector(url).find_json(
                table_name(self.division.name), column, value
            )
        if url:
            database = ServingDatabase(
                self._spark,
                self.division.name,
                self.division.key,
                self.division.serving,
            )
            return database.find_json(column, value)
        table = self._workspace.live(self.division)
        matches_df = (
            point_lookup(table, value)
            if column == table.key
            else secondary_lookup(table, column, value)
        )
        return (
            row.payload
            for row in lookup_json(matches_df, table.key).toLocalIterator(
                prefetchPartitions=True
            )
        )

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def _workspace(self) -> Workspace:
        return Workspace.configured(self._spark, self.config)

    @cached_property
    def _sources(self) -> Tables:
        if self.options.tables:
            return read_tables(self._spark, self.options.tables, self.division.sources)
        return self._workspace.raw().read(
            [src for src in self.config.sources if src.table in self.division.sources]
        )


def _print_build_result(outcome: Outcome) -> None:
    print(
        f"{outcome.division}: built {outcome.built_rows} rows, serving {outcome.served.served_rows}"
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config",
        action="append",
        metavar="FILE",
        help="TOML file, or 'shop'; repeat to overlay",
    )
    common.add_argument(
        "--root",
        metavar="DIR",
        help="use csv/, warehouse/, exports/ and serving/ in this folder",
    )
    common.add_argument(
        "--division", help="default: the first that the configuration refreshes"
    )
    common.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today, or a job's own"
    )
    common.add_argument(
        "--label", help="tells runs of one day apart; repeat it to resume a stopped run"
    )

    parser = argparse.ArgumentParser(
        prog="keyfold", description="Build and publish wide lookup tables with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands = {
        name: subparsers.add_parser(
            name, parents=[common], help=method.__doc__, description=method.__doc__
        )
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    for name in ("preflight", "build", "refresh"):
        commands[name].add_argument(
            "--tables", metavar="DIR", help="read NAME.parquet here, not the loaded CSV"
        )
    for name in ("merge", "stream", "job"):
        commands[name].add_argument(
            "--tables",
            metavar="DIR",
            required=True,
            help="the folder with NAME.parquet",
        )
    for name in ("merge", "stream"):
        commands[name].add_argument(
            "--into",
            dest="table",
            metavar="DIR",
            required=True,
            help="the table's folder",
        )
    commands["refresh"].add_argument(
        "--retry-seconds", type=float, default=300, help="pause before the retry"
    )
    commands["merge"].add_argument(
        "--publish", action="store_true", help="then make it the live Parquet table"
    )
    commands["lookup"].add_argument("value")
    commands["lookup"].add_argument("--by", metavar="COLUMN")
    commands["stream"].add_argument("name", choices=STREAMS)
    commands["stream"].add_argument(
        "--every",
        metavar="INTERVAL",
        help="like '1 minute'; default: catch up and stop",
    )
    commands["job"].add_argument("name", choices=JOBS, metavar="NAME")
    commands["job"].add_argument("--output", metavar="DIR")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("keyfold").setLevel(logging.INFO)
    try:
        getattr(Commands(options), options.command)()
    except KeyfoldError as error:
        print(f"keyfold: {error}", file=sys.stderr)
        return 1
    return 0
