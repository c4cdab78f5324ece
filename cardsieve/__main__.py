"""Entry point for `python -m cardsieve` and spark-submit."""

import sys

from cardsieve.cli import main

sys.exit(main())
