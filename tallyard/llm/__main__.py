"""Run one corpus query from the command line: `python -m tallyard.llm --help`."""

from tallyard.cli import main
from tallyard.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
