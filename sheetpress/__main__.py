"""CLI entry point for ``python -m sheetpress`` and ``spark-submit``."""

import sys

from sheetpress.cli import main

sys.exit(main())
