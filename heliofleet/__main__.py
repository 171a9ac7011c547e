"""Entry point for ``python -m heliofleet`` and ``spark-submit``."""

from heliofleet.cli import main

if __name__ == "__main__":
    main()
