"""Command-line interface: ``python -m tabmill list``, ``run`` and ``score``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from tabmill.plans.catalogue import Jobs, discover_jobs
from tabmill.plans.survival import score_passengers
from tabmill.scratch import job_scope
from tabmill.session import get_spark_session
from tabmill.sources.stores import Outputs


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run a CLI command. ``jobs`` defaults to the jobs discovered in ``tabmill.plans``."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    if args.command == "run":
        options = dict(args.options)
        job_params = list(inspect.signature(jobs[args.job]).parameters)[2:]
        if unknown := options.keys() - job_params:
            parser.error(
                f"{args.job} has no option {', '.join(sorted(unknown))}; it takes {job_params or 'none'}"
            )
    spark = get_spark_session(args.master)
    output_store = Outputs(spark, args.out)
    with job_scope(spark):
        if args.command == "score":
            result_df = score_passengers(
                args.model, spark.read.parquet(args.passengers)
            )
        else:
            default_options = (
                {"out_dir": output_store.root} if "out_dir" in job_params else {}
            )
            result_df = jobs[args.job](spark, args.tables, **default_options | options)
        output_store.write("result", result_df).show(args.show)
    print(f"Stored in {output_store.versions('result').latest()}")


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out",
        help="folder for the stored tables and models; by default a new shared folder",
    )
    common.add_argument(
        "--master",
        help="Spark master address; by default the one that Spark is configured with",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="tabmill", description="From raw tables to evaluated models on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="say what each job does")
    run = commands.add_parser(
        "run", parents=[common], help="run a job and store its result"
    )
    run.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument(
        "--tables",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    run.add_argument(
        "--set",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
    )
    if "survival_fit_save_score" in job_names:
        score = commands.add_parser(
            "score",
            parents=[common],
            help="score raw passengers with a saved survival model",
        )
        score.add_argument(
            "--model",
            required=True,
            help="output folder of the job survival_fit_save_score",
        )
        score.add_argument(
            "--passengers", required=True, help="Parquet table of raw passenger rows"
        )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


if __name__ == "__main__":
    main()
