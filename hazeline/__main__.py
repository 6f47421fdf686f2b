"""CLI entry point for `python -m hazeline` and `spark-submit`."""

import sys

from hazeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
