"""Run a corpus operator on a directory of tables: `python -m changeloom.llm NAME DATA OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from changeloom.llm import queries
from changeloom.session import build_session, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser("changeloom.llm", description=queries.__doc__)
    parser.add_argument("name", choices=jobs)
    parser.add_argument(
        "data", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="the new Parquet folder for the result")
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        jobs[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
