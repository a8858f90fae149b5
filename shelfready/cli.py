"""Command-line interface: ``python -m shelfready JOB DATA_DIR [options]``.

Each job in :mod:`shelfready.plans` is a subcommand, with its keyword arguments exposed as options.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from fractions import Fraction
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from shelfready import plans
from shelfready.cluster import create_session_builder
from shelfready.operators.profiles import Profile
from shelfready.plans.selection import ItemRange
from shelfready.rules import Rules
from shelfready.sources.database import CatalogDatabase

Job = Callable[..., DataFrame]

# Maps a job parameter's type annotation to its add_argument() kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Fraction: {"type": Fraction},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Mapping[str, Sequence[str]] | None: {"type": json.loads, "metavar": "JSON"},
    dict[str, ItemRange] | None: {"type": json.loads, "metavar": "JSON"},
    dict[str, float] | None: {"type": json.loads, "metavar": "JSON"},
    Profile: {"type": lambda text: Profile(**json.loads(text)), "metavar": "JSON"},
    CatalogDatabase: {"type": CatalogDatabase, "metavar": "JDBC_URL"},
}


def get_all_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_jobs(import_module(module.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Job] | None = None
) -> None:
    """Run a job from ``commands`` (default: all jobs) and write or preview its result."""
    options = vars(_build_parser(commands or get_all_jobs()).parse_args(argv))
    job, output, rules = (options.pop(name) for name in ("job", "output", "rules"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfready").setLevel(logging.INFO)
    spark = create_session_builder(f"shelfready {job.__name__}").getOrCreate()
    if rules:
        rules.apply(spark)
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs_by_name: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfready")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--rules", type=Rules.parse, metavar="JSON", help="local rules"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            default = date.today() if param.name == "run_date" else param.default
            flag = f"--{param.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            subparser.add_argument(
                flag, default=default, required=default is param.empty, **kwargs
            )
    return parser
