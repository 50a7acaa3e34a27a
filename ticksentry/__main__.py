"""CLI entry point for ``python -m ticksentry``."""

from ticksentry.cli import main

if __name__ == "__main__":
    main()
