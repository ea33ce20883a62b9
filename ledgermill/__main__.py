"""CLI entry point for ``python -m ledgermill`` and ``spark-submit``."""

import sys

from ledgermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
