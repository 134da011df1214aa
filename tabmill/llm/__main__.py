"""Command-line entry point for the corpus jobs: ``python -m tabmill.llm list`` and ``run``."""

from tabmill.__main__ import main
from tabmill.llm import jobs
from tabmill.plans.catalogue import collect_module_jobs

if __name__ == "__main__":
    main(jobs=collect_module_jobs(jobs))
