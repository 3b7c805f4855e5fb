"""CLI entry point. Run with `python -m oddslake`, or pass this file to `spark-submit`."""

from oddslake.cli import main

if __name__ == "__main__":
    main()
