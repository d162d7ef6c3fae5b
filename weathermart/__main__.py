"""CLI entry point for ``python -m weathermart`` and ``spark-submit``."""

import sys

from weathermart.cli import main

sys.exit(main())
