"""survey_mart: turn a paged feed of nested survey submissions into a survey star schema on Spark.

The package is a set of ``DataFrame -> DataFrame`` builders with I/O at the edges:

* ``sources``    read landed submissions and raw fetched feed pages, JDBC tables;
* ``operators``  flatten nested submissions, dimension lookups, grouping helpers;
* ``functions``  column expressions for typed conversions, folding, keys and dates;
* ``plans``      the model loads (four dimensions and a fact), data-quality checks,
                 reports and whole weekly runs;
* ``streaming``  Structured Streaming versions of the feed jobs;
* ``jobs``       runnable jobs over a folder of Parquet tables.
"""

from survey_mart.settings import LoadSettings

__all__ = ["LoadSettings"]
