"""Command-line interface: ``python -m shelfcast.llm JOB DATA_DIR [options]``."""

from shelfcast.cli import main
from shelfcast.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
