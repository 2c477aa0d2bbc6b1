"""CLI entry point. Run `python -m hearsift`, or submit this file with `spark-submit`."""

import sys

from hearsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
