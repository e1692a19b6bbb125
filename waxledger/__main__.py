"""Entry point for ``python -m waxledger`` and for ``spark-submit``."""

from waxledger.cli import main

if __name__ == "__main__":
    main()
