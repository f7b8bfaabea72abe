"""Entry point for ``python -m spokeflow`` and ``spark-submit``."""

from spokeflow.cli import main

if __name__ == "__main__":
    main()
