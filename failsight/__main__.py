"""Run one job from the command line and write its result as Parquet.

    python -m failsight detection.detect_brute_force_history /data/siem /out/alerts
    spark-submit --py-files failsight.zip -m failsight streaming.jobs.live_failure_counter /data/siem /out/counts

The job is named by its module under ``failsight.plans`` (or a module path
starting with ``streaming.``) and its function name. Extra ``--param
name=value`` options are passed to the job as keyword arguments (integers,
floats and comma-separated lists are converted).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from failsight.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text.split(",") if "," in text else text


def resolve(name: str):
    """The job function for ``module.function`` (plans) or ``streaming.module.function``."""
    module, _, function = name.rpartition(".")
    package = "failsight." + module if module.startswith("streaming.") else "failsight.plans." + module
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="failsight", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, e.g. detection.detect_brute_force_history")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
