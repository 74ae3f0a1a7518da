"""Entry point for `python -m cardwarden` and `spark-submit`."""

import sys

from cardwarden.cli import main

sys.exit(main())
