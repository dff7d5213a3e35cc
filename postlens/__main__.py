"""CLI entry point for ``python -m postlens`` and ``spark-submit postlens/__main__.py``."""

from postlens.cli import main

if __name__ == "__main__":
    main()
