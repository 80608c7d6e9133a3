"""CLI entry point: ``python -m roadtide`` or ``spark-submit roadtide/__main__.py``."""

from roadtide.cli import main

if __name__ == "__main__":
    main()
