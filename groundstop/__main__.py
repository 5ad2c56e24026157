"""CLI entry point for ``python -m groundstop`` and ``spark-submit``."""

from groundstop.cli import main

if __name__ == "__main__":
    main()
