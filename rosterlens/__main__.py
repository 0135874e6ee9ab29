"""Entry point for ``python -m rosterlens`` and for ``spark-submit``."""

import sys

from rosterlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
