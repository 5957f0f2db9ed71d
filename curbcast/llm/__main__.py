"""Run one corpus job on a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from curbcast.cli import get_module_jobs
from curbcast.llm import jobs
from curbcast.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(prog="curbcast.llm", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
