"""Entry point for ``spark-submit`` and ``python -m spanwood``."""

import sys

from spanwood.cli import main

if __name__ == "__main__":
    sys.exit(main())
