"""CLI entry point for ``python -m chairside`` and ``spark-submit``."""

import sys

from chairside.cli import main

if __name__ == "__main__":
    sys.exit(main())
