"""Command-line interface: ``python -m reviewlens JOB --data-dir FOLDER [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reviewlens import plans, streaming
from reviewlens.errors import InvalidInputError, MissingInputError, SizeLimitError
from reviewlens.session import session_builder

SHOWN_ROWS = 50

Jobs = dict[str, Callable[..., DataFrame]]

# argparse settings for the job parameters that follow ``spark`` and ``data_dir``.
OPTIONS = {
    "output_dir": {
        "help": "folder for the job's files; use the same one again to resume or refresh"
    },
    "log_dir": {"help": "folder of the stored prediction log"},
    "models_dir": {"help": "the 'models' folder that a training job has filled"},
    "dataset": {"help": "work on this dataset only"},
    "datasets": {"help": "work on these datasets only", "nargs": "+"},
    "stages": {"help": "run these stages only", "nargs": "+"},
    "channels": {"help": "run these channels only", "nargs": "+"},
    "store_domains": {"help": "domains of further stores", "nargs": "+"},
    "upload_id": {"help": "work on this upload only", "type": int},
    "review": {
        "help": 'one review as JSON, such as {"review_text": "...", "dataset": "..."}',
        "type": json.loads,
    },
    "review_files": {
        "help": 'the CSV file or folder of each dataset as JSON: {"retail": "..."}',
        "type": json.loads,
    },
}


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name: public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def find_jobs() -> Jobs:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewlens").setLevel(logging.INFO)
    try:
        result_df = job(session_builder().getOrCreate(), **options)
    except (MissingInputError, InvalidInputError, SizeLimitError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(SHOWN_ROWS)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewlens", description="Screen product reviews for fakes with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **OPTIONS.get(option, {}), **kwargs
            )
    return parser
