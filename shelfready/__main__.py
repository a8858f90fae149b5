"""Entry point for ``python -m shelfready`` and for ``spark-submit``."""

from shelfready.cli import main

if __name__ == "__main__":
    main()
