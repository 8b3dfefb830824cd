"""Command-line interface: ``python -m reviewlens.llm JOB --data-dir FOLDER [options]``."""

from reviewlens.cli import get_module_jobs, main
from reviewlens.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
