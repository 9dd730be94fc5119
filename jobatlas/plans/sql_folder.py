"""Materialize a folder of SQL files as tables.

Each `<name>.sql` file contains one SELECT and produces the table `<name>`. Input tables are
referenced by placeholders, as in `FROM {jobs_clean}`, which name a source or another file in the
folder. Escape literal braces by doubling them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from string import Formatter
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from jobatlas.operators.parallel import run_concurrently
from jobatlas.sources.folders import Folder
from jobatlas.sources.store import Store

# SQL versions of the three serving tables. Also a template for custom SQL folders.
SERVING_SQL_DIR = files(__package__) / "serving_sql"


def build_sql_folder(
    folder: str | Traversable, sources: Mapping[str, DataFrame | str], store: Store
) -> list[str]:
    """Create or replace one table per SQL file in dependency order, and return the table names in that order.

    `sources` maps each external table name to a DataFrame or a catalog table name. Tables whose
    dependencies are ready are built concurrently.
    """
    statements = read_files(store.spark, folder, ".sql")
    dependencies = {
        name: _extract_placeholders(statements[name]) for name in sorted(statements)
    }
    if name_conflicts := statements.keys() & sources.keys():
        raise ValueError(
            f"These files are named like sources: {', '.join(sorted(name_conflicts))}."
        )
    for name, inputs in dependencies.items():
        if unknown_tables := inputs - statements.keys() - sources.keys():
            raise ValueError(
                f"{name}.sql reads unknown tables: {', '.join(sorted(unknown_tables))}."
            )

    tables = {
        name: store.spark.table(src) if isinstance(src, str) else src
        for name, src in sources.items()
    }

    def build_table(name: str) -> DataFrame:
        inputs = {table: tables[table] for table in dependencies[name]}
        # Spark only unescapes doubled braces when the statement is given format arguments.
        statement = statements[name] if inputs else statements[name].format()
        return store.replace(name, store.spark.sql(statement, **inputs))

    sorter = TopologicalSorter(
        {name: inputs - sources.keys() for name, inputs in dependencies.items()}
    )
    sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        tables.update(
            zip(
                ready,
                run_concurrently(
                    store.spark, *(partial(build_table, name) for name in ready)
                ),
                strict=True,
            )
        )
        sorter.done(*ready)
    return [name for name in tables if name in statements]


def read_files(
    spark: SparkSession, folder: str | Traversable, suffix: str
) -> dict[str, str]:
    """Read the files ending in `suffix`, keyed by name without the suffix. `folder` is local unless it is a URI."""
    if isinstance(folder, str) and urlsplit(folder).scheme:
        remote = Folder(spark, folder)
        if not remote.exists():
            raise FileNotFoundError(folder)
        return {
            name.removesuffix(suffix): remote.read_text(name)
            for name in remote.names()
            if name.endswith(suffix)
        }
    entries = (Path(folder) if isinstance(folder, str) else folder).iterdir()
    return {
        file.name.removesuffix(suffix): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(suffix)
    }


def _extract_placeholders(statement: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(statement) if name is not None}
