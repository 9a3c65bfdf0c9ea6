"""Run one weekly load (``python -m survey_mart`` or ``spark-submit survey_mart/__main__.py``).

    python -m survey_mart --store hdfs:///warehouse/survey --inputs hdfs:///landing/survey \\
        --as-of 2025-06-01T06:00:00 [--full-reload] [--load-id run-2025-06-01] [--quarantine]

``--inputs`` is a folder with ``feed_pages``, ``students`` and ``schools`` (and, for a
full reload, ``pulse_responses``) as Parquet tables. The default mode is the
incremental run: the cursor from the store's staging, newer fed submissions,
staging replaced, new model rows appended. ``--full-reload`` rebuilds staging from
all landed and fetched submissions instead and appends whatever model rows are
missing. The rows written per table are printed as JSON.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime

from pyspark.sql import SparkSession

from survey_mart.plans import runs
from survey_mart.plans.store import TableStore, scratch_root
from survey_mart.settings import LoadSettings
from survey_mart.sources.tables import TableFolder


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="survey_mart", description=__doc__.splitlines()[0])
    parser.add_argument("--store", required=True, help="folder of staging and the model tables")
    parser.add_argument("--inputs", required=True, help="folder of the input Parquet tables")
    parser.add_argument("--as-of", required=True, type=datetime.fromisoformat,
                        help="run time, e.g. 2025-06-01T06:00:00 (wall clock)")
    parser.add_argument("--full-reload", action="store_true",
                        help="rebuild staging from all history instead of the cursor")
    parser.add_argument("--load-id", default=None,
                        help="write this run's model rows under a load id (reruns replace)")
    parser.add_argument("--quarantine", action="store_true",
                        help="hold submissions with unconvertible values back in a quarantine "
                             "table (incremental mode)")
    parser.add_argument("--system", default=LoadSettings.system)
    parser.add_argument("--category", default=LoadSettings.category)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, int]:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("survey-mart-weekly").getOrCreate()
    scratch_root(spark)
    settings = LoadSettings(system=args.system, category=args.category)
    inputs = TableFolder(spark, args.inputs)
    store = TableStore(spark, args.store)
    if args.full_reload:
        counts = runs.full_reload(store, inputs.pulse_responses, inputs.feed_pages,
                                  inputs.students, inputs.schools, settings, args.as_of,
                                  args.load_id)
    else:
        counts = runs.incremental_run(store, inputs.feed_pages, inputs.students, inputs.schools,
                                      settings, args.as_of, args.load_id,
                                      quarantine=args.quarantine)
    print(json.dumps(counts))
    return counts


if __name__ == "__main__":
    main()
