"""CLI entry point for ``python -m glyphmill`` and ``spark-submit``."""

import sys

from glyphmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
