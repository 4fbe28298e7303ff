"""CLI entry point for ``python -m tabscore``."""

from tabscore.cli import main

if __name__ == "__main__":
    main()
