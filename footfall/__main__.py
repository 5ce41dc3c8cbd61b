"""Entry point for ``python -m footfall`` and for spark-submit."""

from footfall.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
