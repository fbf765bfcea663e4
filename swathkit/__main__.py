"""CLI entry point for ``python -m swathkit`` and ``spark-submit``."""

from swathkit.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
