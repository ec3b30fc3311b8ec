"""Entry point for ``python -m ictalwatch`` and for ``spark-submit``."""

from ictalwatch.cli import main

if __name__ == "__main__":
    main()
