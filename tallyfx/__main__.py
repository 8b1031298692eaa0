"""CLI entry point for ``python -m tallyfx`` and ``spark-submit tallyfx/__main__.py``."""

from tallyfx.cli import main

if __name__ == "__main__":
    main()
