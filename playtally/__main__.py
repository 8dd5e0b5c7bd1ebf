"""Entry point for ``python -m playtally`` and ``spark-submit playtally/__main__.py``."""

from playtally.cli import main

if __name__ == "__main__":
    main()
