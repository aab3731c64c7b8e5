"""Run a corpus job from the command line: python -m staycast.llm JOB DATA_DIR."""

from staycast.cli import main
from staycast.jobs import get_module_jobs
from staycast.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
