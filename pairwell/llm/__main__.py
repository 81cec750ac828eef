"""``python -m pairwell.llm JOB DATA_DIR OUTPUT_DIR`` runs one of the corpus jobs."""

from pairwell.cli import discover_jobs, main
from pairwell.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
