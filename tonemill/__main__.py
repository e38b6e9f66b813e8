"""CLI entry point for ``python -m tonemill`` and ``spark-submit tonemill/__main__.py``."""

from tonemill.cli import main

if __name__ == "__main__":
    main()
