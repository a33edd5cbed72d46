"""Run a corpus job: ``python -m coverline.llm JOB DATA_DIR [options]``."""

from coverline import cli
from coverline.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
