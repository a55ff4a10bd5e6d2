"""CLI entry point for `python -m crewhouse` and spark-submit."""

from crewhouse.cli import main

if __name__ == "__main__":
    main()
