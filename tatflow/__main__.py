"""Run one job and write its result as Parquet.

    python -m tatflow JOB SOURCE_DIR OUTPUT_PATH [PUBLISH_DIR]
    spark-submit --py-files tatflow.zip tatflow/__main__.py JOB SOURCE_DIR OUTPUT_PATH [PUBLISH_DIR]

``JOB`` names a function of ``tatflow.jobs`` (``python -m tatflow --list``
prints them).  Jobs that publish tables write them to ``PUBLISH_DIR``, replacing those of
an earlier run.  The session comes from the environment (``spark-submit`` or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from tatflow import jobs


def job_names() -> list[str]:
    """Public functions of ``tatflow.jobs`` taking ``(spark, source_dir)``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    if len(argv) not in (3, 4) or argv[0] not in job_names():
        print(__doc__, file=sys.stderr)
        return 2
    job, source_dir, output, *publish_dir = argv
    if publish_dir and "output_dir" not in inspect.signature(getattr(jobs, job)).parameters:
        print(f"{job} publishes no tables to a chosen folder", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tatflow-{job}").getOrCreate()
    getattr(jobs, job)(spark, source_dir, *publish_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
