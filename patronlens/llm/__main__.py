"""CLI entry point for the corpus jobs: ``python -m patronlens.llm``."""

from patronlens.cli import main
from patronlens.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="python -m patronlens.llm")
