"""CLI entry point for `python -m jobatlas` and `spark-submit jobatlas/__main__.py`."""

from jobatlas.cli import main

if __name__ == "__main__":
    main()
