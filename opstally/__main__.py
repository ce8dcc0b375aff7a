"""Entry point for ``python -m opstally`` and ``spark-submit``."""

from opstally.cli import main

if __name__ == "__main__":
    main()
