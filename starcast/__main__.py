"""CLI entry point. Run `python -m starcast` or pass this file to `spark-submit`."""

import sys

from starcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
