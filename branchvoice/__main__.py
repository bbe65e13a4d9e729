"""CLI entry point for `python -m branchvoice` and spark-submit."""

import sys

from branchvoice.cli import main

if __name__ == "__main__":
    sys.exit(main())
