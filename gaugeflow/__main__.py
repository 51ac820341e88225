"""CLI entry point for ``python -m gaugeflow`` and ``spark-submit``."""

from gaugeflow.cli import main

if __name__ == "__main__":
    main()
