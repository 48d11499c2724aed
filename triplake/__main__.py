"""CLI entry point for ``python -m triplake`` and ``spark-submit triplake/__main__.py``."""

import sys

from triplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
