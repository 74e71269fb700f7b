"""Entry point for ``python -m starmill`` and spark-submit."""

from starmill.cli import main

if __name__ == "__main__":
    main()
