"""Run a job with ``python -m airledger`` or ``spark-submit``."""

import sys

from airledger.cli import main

sys.exit(main())
