"""The entry point for ``python -m waybill`` and ``spark-submit``."""

import sys

from waybill.cli import main

sys.exit(main())
