"""CLI entry point for `python -m threadlake` and `spark-submit`."""

import sys

from threadlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
