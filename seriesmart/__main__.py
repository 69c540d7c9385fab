"""CLI entry point for `python -m seriesmart` and `spark-submit seriesmart/__main__.py`."""

from seriesmart.cli import main

if __name__ == "__main__":
    main()
