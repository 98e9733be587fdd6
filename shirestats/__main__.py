"""Entry point for ``python -m shirestats`` and ``spark-submit``."""

from shirestats.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
