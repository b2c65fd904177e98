"""Entry point for ``python -m drawlake`` and for ``spark-submit``."""

from drawlake.cli import main

if __name__ == "__main__":
    main()
