"""Warehouse load: an external table over headerless people files, appended into an ORC table.

The folder is declared in the catalog as an external text table, one line per
row, and a view over it parses the lines, so every session that shares the
catalog reads typed rows, and the field rules (split at every comma, missing
fields NULL, numbers read only when they are integers) do not depend on a CSV
reader's quoting or trimming. The ORC table is created if missing and the
rows are appended by position.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from worktrace.operators.records import PEOPLE_ETL_DDL, PEOPLE_FIELDS_SQL, people_rows


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _literal(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def declare_people_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare typed people rows over the files of a folder as ``<name>`` in the catalog.

    The lines themselves are the external table ``<name>_lines``. Declaring a
    name again over another folder points both at that folder; the files of
    the earlier one stay as they are. Any other kind of table under the name
    ``<name>_lines`` is an error.
    """
    lines = f"{name}_lines"
    if spark.catalog.tableExists(lines):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(lines)}").collect()}
        if (about.get("Type"), about.get("Provider")) != ("EXTERNAL", "text"):
            raise ValueError(f"{lines} exists and is not an external text table")
        spark.sql(f"ALTER TABLE {_quote(lines)} SET LOCATION {_literal(location)}")
        spark.catalog.refreshTable(lines)
    else:
        spark.sql(f"CREATE TABLE {_quote(lines)} (value STRING) USING text LOCATION {_literal(location)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {PEOPLE_FIELDS_SQL} FROM {_quote(lines)}")
    return spark.table(name)


def ensure_orc_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the ORC table for loaded people if it does not exist."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({PEOPLE_ETL_DDL}) USING orc{where}")


def load_people(
    spark: SparkSession,
    source_dir: str,
    external_name: str,
    orc_name: str,
    as_of: _dt.date | None = None,
    orc_location: str | None = None,
) -> DataFrame:
    """Declare the external table, create the ORC table if missing and append this run's rows.

    Returns the rows this run appended.
    """
    people = declare_people_table(spark, external_name, source_dir)
    ensure_orc_table(spark, orc_name, orc_location)
    rows = people_rows(people, as_of)
    rows.write.insertInto(orc_name)
    return rows
