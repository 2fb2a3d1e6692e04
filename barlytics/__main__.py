"""Entry point for ``python -m barlytics`` and ``spark-submit``."""

import sys

from barlytics.cli import main

sys.exit(main())
