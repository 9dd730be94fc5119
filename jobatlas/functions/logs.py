"""Parsing of the pipeline logs stored in the run ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each log entry is a single line: timestamp, pipeline name, level and message.
LINE_FORMAT = "%(asctime)s - %(name)s - %(levelname)s - %(message)s"
_SEPARATOR = " - "
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"


def log_entries(logs: Column) -> Column:
    """Parse a log into (time, level, message) entries in line order, skipping other lines such as tracebacks."""

    def parse_entry(parts: Column) -> Column:
        well_formed = (F.size(parts) == 4) & parts[0].rlike(_TIMESTAMP_PATTERN)
        time = F.when(
            well_formed,
            F.replace(parts[0], F.lit(","), F.lit(".")).try_cast("timestamp_ntz"),
        )
        return F.struct(
            time.alias("time"),
            F.get(parts, 2).alias("level"),
            F.get(parts, 3).alias("message"),
        )

    lines = F.transform(F.split(logs, "\n"), lambda line: F.split(line, _SEPARATOR, 4))
    return F.filter(
        F.transform(lines, parse_entry), lambda entry: entry["time"].isNotNull()
    )


def last_message(entries: Column, level: str) -> Column:
    """Return the last message logged at `level`, or null if there is none."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["level"] == level), F.lit(-1)
    )["message"]
