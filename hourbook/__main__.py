"""CLI entry point for `python -m hourbook` and spark-submit."""

from hourbook.cli import main

if __name__ == "__main__":
    main()
