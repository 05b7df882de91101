"""Entry point for ``python -m shelfwise`` and for ``spark-submit``."""

import sys

from shelfwise.cli import main

sys.exit(main())
