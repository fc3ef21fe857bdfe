"""CLI entry point for the corpus jobs: ``python -m glyphmill.llm JOB DATA_DIR``."""

import sys

from glyphmill.cli import main
from glyphmill.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
