"""CLI entry point for ``python -m blockreach build`` and ``python -m blockreach query``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from blockreach import __version__, plans
from blockreach.jobs.build import build_layers
from blockreach.model import DEFAULT_RULES
from blockreach.operators.providers import LIST_ORDERINGS
from blockreach.scratch import discarding_intermediates
from blockreach.session import create_session
from blockreach.sinks.tables import write_table
from blockreach.sources.warehouse import Warehouse
from blockreach.states import US_STATES

log = logging.getLogger("blockreach")


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public functions of the ``plans`` package, keyed by name."""
    module_names = [
        module.name for module in iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = [
        import_module(name) for name in module_names if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(options: argparse.Namespace) -> int:
    spark = create_session()
    code_lists = Warehouse(spark, options.code_lists) if options.code_lists else None
    build = build_layers(
        spark,
        options.base_folders,
        options.states,
        options.output,
        flat=options.flat,
        reports=options.reports,
        known_states=code_lists.states if code_lists else US_STATES,
        rules=code_lists.rules if code_lists else DEFAULT_RULES,
        list_ordering=options.list_ordering,
        joined_ids=options.joined_ids,
        strict=options.strict,
    )
    layer_count = build.result.count()
    log.info("Wrote %d layers", layer_count)
    return 0 if layer_count else 1


def _query(options: argparse.Namespace) -> int:
    query = get_builtin_queries()[options.name]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(create_session(), options.tables, **output_kwargs)
    if not options.output:
        result_df.show()
        return 0
    result_path = f"{options.output}/_query/result" if output_kwargs else options.output
    write_table(result_df, result_path)
    log.info("Wrote %s, with the query's rows in %s", options.output, result_path)
    return 0


def _list(_options: argparse.Namespace) -> int:
    for name, query in sorted(get_builtin_queries().items()):
        print(f"{name}: {query.__doc__}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "blockreach", description="Fixed broadband coverage analytics on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build = subparsers.add_parser(
        "build", help="turn delivery folders into GeoJSON and GeoPackage layers"
    )
    build.set_defaults(run=_build)
    build.add_argument("base_folders", nargs="+", metavar="BASE_FOLDER")
    build.add_argument(
        "--states",
        nargs="+",
        help="abbreviations and ranges such as AL..AZ (default: all)",
    )
    build.add_argument(
        "--output", help="where layers go (default: beside the availability files)"
    )
    build.add_argument(
        "--flat",
        action="store_true",
        help="put state folders straight in the output folder",
    )
    build.add_argument(
        "--reports", help="the folder for skipped states and quarantined rows"
    )
    build.add_argument(
        "--code-lists",
        metavar="TABLE_FOLDER",
        help="take states and technologies from these tables",
    )
    build.add_argument(
        "--list-ordering",
        choices=LIST_ORDERINGS,
        default="text",
        help="how to pick the provider list",
    )
    build.add_argument(
        "--joined-ids", action="store_true", help="comma-join the location ids in stats"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail on any missing input or invalid row"
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=sorted(get_builtin_queries()), metavar="NAME")
    query.add_argument("tables", metavar="TABLE_FOLDER")
    query.add_argument(
        "--output",
        help="the folder for all that the query writes (default: show the first rows)",
    )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with discarding_intermediates():
            return options.run(options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1


if __name__ == "__main__":
    sys.exit(main())
