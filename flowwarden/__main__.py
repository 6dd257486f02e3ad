"""CLI entry point. Run with ``python -m flowwarden`` or pass this file to ``spark-submit``."""

import sys

from flowwarden.cli import main

sys.exit(main())
