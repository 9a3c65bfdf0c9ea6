"""Stored SQL steps over the current tables, for teams that keep queries as SQL text.

``run_sql_step`` registers staging and the model tables of a store as temporary
views, defines ``school_year(ts)`` as a SQL function with the site's start month,
and runs a ``SELECT`` with named parameters (``:as_of``), so a stored statement is
planned by Catalyst like any DataFrame job. ``append_sql_step`` runs a statement kept
as a text file and appends its rows to the table that the file is named after.
"""

from __future__ import annotations

from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from survey_mart.plans.store import TableStore
from survey_mart.schemas import MODEL_LOAD_ORDER
from survey_mart.settings import LoadSettings


def register_school_year(spark: SparkSession, settings: LoadSettings) -> None:
    """``school_year(ts)``: the calendar year, plus one from the start month on."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION school_year(d TIMESTAMP_NTZ) RETURNS INT "
        f"RETURN CAST(year(d) + IF(month(d) >= {int(settings.school_year_start_month)}, 1, 0) "
        "AS INT)"
    )


def register_views(store: TableStore) -> None:
    """Staging and the five model tables as temporary views under their own names."""
    for name in ["staging", *MODEL_LOAD_ORDER]:
        if name == "staging" and not store.exists(name):
            continue
        store.read(name).createOrReplaceTempView(name)


def run_sql_step(spark: SparkSession, store: TableStore, statement: str,
                 settings: LoadSettings, args: dict[str, Any] | None = None) -> DataFrame:
    """Run one stored ``SELECT`` over the store's tables with named parameters."""
    register_school_year(spark, settings)
    register_views(store)
    return spark.sql(statement, args=args or {})


STEPS = Path(__file__).parent / "steps"


def append_sql_step(spark: SparkSession, store: TableStore, file: Path, settings: LoadSettings,
                    args: dict[str, Any] | None = None) -> str:
    """Run the ``SELECT`` in ``file`` and append its rows; returns the table's name.

    The table is the file's name without its ending. A result without rows adds none.
    """
    rows = run_sql_step(spark, store, file.read_text(encoding="utf-8"), settings, args)
    store.append_plain(file.stem, rows)
    return file.stem
