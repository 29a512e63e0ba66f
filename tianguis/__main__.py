"""CLI entry point for ``python -m tianguis`` and ``spark-submit``."""

import sys

from tianguis.cli import main

if __name__ == "__main__":
    sys.exit(main())
