"""Entry point for `python -m wattlake` and for spark-submit."""

import sys

from wattlake.cli import main

sys.exit(main())
