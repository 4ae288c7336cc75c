"""Command-line entry point for the survival jobs, for use with spark-submit.

    spark-submit keelson/cli.py /path/to/passengers.csv [--model svm|logistic]

The first argument is the CSV file or folder; the job fails when it does not
exist. The session comes from spark-submit (master, memory and other settings
are the cluster's); the evaluation record is printed and the coefficients
and metrics are logged.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from keelson.plans.jobs import survival_job
from keelson.plans.presets import LOGISTIC_PRESET, SVM_PRESET

PRESETS = {"svm": SVM_PRESET, "logistic": LOGISTIC_PRESET}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Train and evaluate a survival model on passenger CSV files.")
    parser.add_argument("csv_path", help="CSV file, folder or glob of passenger records")
    parser.add_argument("--model", choices=sorted(PRESETS), default="svm", help="model preset (default: svm)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("keelson-survival").getOrCreate()
    try:
        report = survival_job(spark, args.csv_path, PRESETS[args.model])
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 2
    report.show(truncate=False, vertical=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
