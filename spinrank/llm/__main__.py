"""Run a corpus job: ``python -m spinrank.llm JOB DATA_DIR [OPTION=VALUE ...]``."""

from spinrank.cli import main
from spinrank.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
