"""Run one corpus operator on a data folder and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from jobatlas.llm.queries import QUERIES
from jobatlas.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m jobatlas.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
