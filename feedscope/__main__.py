"""CLI entry point for `python -m feedscope` and spark-submit."""

from feedscope.cli import main

if __name__ == "__main__":
    main()
