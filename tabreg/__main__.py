"""CLI entry point for `python -m tabreg` and `spark-submit tabreg/__main__.py`."""

from tabreg.cli import main

if __name__ == "__main__":
    main()
