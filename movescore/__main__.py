"""CLI entry point for `python -m movescore` and `spark-submit`."""

import sys

from movescore.cli import main

sys.exit(main())
