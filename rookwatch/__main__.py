"""Run a job: `python -m rookwatch --help`."""

from rookwatch.cli import main

if __name__ == "__main__":
    main()
