"""CLI entry point for ``python -m tapewise``."""

from tapewise.cli import main

if __name__ == "__main__":
    main()
