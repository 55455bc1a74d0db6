"""CLI entry point. Run `python -m tillwater` or pass this file to spark-submit."""

import sys

from tillwater.cli import main

if __name__ == "__main__":
    sys.exit(main())
