"""CLI entry point for the corpus queries: ``python -m tianguis.llm QUERY --data-dir FOLDER``."""

import sys

from tianguis.cli import main
from tianguis.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in QUERIES}))
