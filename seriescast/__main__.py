"""Entry point for ``python -m seriescast`` and ``spark-submit``."""

from seriescast.cli import main

if __name__ == "__main__":
    main()
