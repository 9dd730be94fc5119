"""Named tables under a common root folder, such as the warehouse, the reporting store or the run log store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobatlas.schemas import CITY_KEY, JOB_KEY, RUN_EVENT_KEY
from jobatlas.sources.folders import create_scratch_folder
from jobatlas.sources.tables import Table

# Primary keys of the standard tables, so callers can open them by name alone.
STANDARD_KEYS = {
    "jobs_raw": ("id",),
    "jobs_clean": JOB_KEY,
    "jobs_archive": JOB_KEY,
    "population": CITY_KEY,
    "replica_jobs": JOB_KEY,
    "replica_population": CITY_KEY,
    "run_log": RUN_EVENT_KEY,
}


class Store:
    """A collection of tables under `root`, which defaults to a scratch folder kept until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "store")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), found_by: Sequence[str] = ()
    ) -> Table:
        return Table(
            self.spark, self.path(name), key or STANDARD_KEYS.get(name, ()), found_by
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and return the stored rows."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def adopt(self, name: str, df: DataFrame) -> Table:
        """Return the named table, seeding it from `df` if missing. `df` must come from a table with the same key."""
        table = self.table(name)
        if not table.exists():
            table.overwrite(df, check_key=False)
        return table
