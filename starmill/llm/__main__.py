"""Command-line entry point for the corpus jobs: ``python -m starmill.llm``."""

from starmill.cli import main
from starmill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
