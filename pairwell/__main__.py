"""Run a job: ``python -m pairwell JOB DATA_DIR OUTPUT_DIR``."""

from pairwell.cli import main

if __name__ == "__main__":
    main()
