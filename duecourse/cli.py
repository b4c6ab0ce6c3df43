"""The command line, for ``python -m duecourse`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duecourse.errors import IntegrityError, SourceError, StorageError
from duecourse.plans.catalog import BATCH_JOBS, SELF_PUBLISHING_JOBS
from duecourse.plans.ingest.dumps import load_dumps
from duecourse.plans.ingest.snapshot import onboard_source, snapshot_database
from duecourse.plans.phases import PHASES, run_all_phases
from duecourse.session import build_session
from duecourse.sources.database import DEFAULT_READERS, Database
from duecourse.sources.declarations import Origin
from duecourse.sources.files import ClusterPath
from duecourse.sources.namespace import Namespace
from duecourse.sources.tables import Table
from duecourse.streaming.catalog import STREAM_JOBS, Inputs

_MAX_DISPLAY_ROWS = 40
_log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, show the start of its result, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options).show(
            _MAX_DISPLAY_ROWS, truncate=40
        )
    except (SourceError, IntegrityError, StorageError) as error:
        _log.error("%s", error)
        return 1
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the source, write both reports, and publish the clean and the feature tables."""
    return run_all_phases(spark, options.source, options.output, options.phase)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one batch job. A result that it does not publish itself goes to OUTPUT/results."""
    job = BATCH_JOBS[options.job]
    extra = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, options.source, **extra)
    if job in SELF_PUBLISHING_JOBS:
        return result
    return Table(ClusterPath(spark, options.output) / "results" / options.job).replace(
        result
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the Parquet files in LANDING/<raw table>."""
    inputs = Inputs(spark, options.source, options.landing, options.files_per_batch)
    job = STREAM_JOBS[options.job](inputs, options.output)
    if options.every is None:
        return job.catch_up(options.state_partitions)
    job.start(options.state_partitions, processingTime=options.every).awaitTermination()
    return job.result.read()


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the raw tables from CSV dumps into a source folder."""
    record_end = "\n" if options.line_feeds else "\r\n"
    return load_dumps(spark, options.dumps, options.output, record_end=record_end)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy all tables of ORIGIN, a JDBC URL or a database of Spark's catalog, into a folder."""
    return snapshot_database(_create_origin(spark, options), options.output)


def _onboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take a snapshot of ORIGIN into OUTPUT/source, and run the whole build on it."""
    return onboard_source(_create_origin(spark, options), options.output)


def _create_origin(spark: SparkSession, options: argparse.Namespace) -> Origin:
    if not options.origin.startswith("jdbc:"):
        return Namespace(spark, options.origin)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(spark, options.origin, options.schema, properties, options.readers)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duecourse")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *places: str, jobs: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        if jobs:
            added.add_argument("job", metavar="JOB", choices=jobs, help=", ".join(jobs))
        for place in places:
            added.add_argument(place, metavar=place.upper())
        return added

    build = add(_build, "source", "output")
    build.add_argument(
        "--phase", type=int, choices=list(PHASES), help="run only this phase"
    )

    add(_run, "source", "output", jobs=sorted(BATCH_JOBS))

    stream = add(_stream, "source", "landing", "output", jobs=sorted(STREAM_JOBS))
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch of a feed"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed at the job's first start"
    )

    load = add(_load, "dumps", "output")
    load.add_argument(
        "--line-feeds", action="store_true", help="records end in LF, not CR LF"
    )

    for command in (_snapshot, _onboard):
        copying = add(command, "origin", "output")
        copying.add_argument(
            "--schema", help="the database schema that holds the tables"
        )
        copying.add_argument(
            "--properties", type=Path, help="a JSON file of connection properties"
        )
        copying.add_argument(
            "--readers", type=int, default=DEFAULT_READERS, help="connections"
        )
    return parser
