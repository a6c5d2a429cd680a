"""The activity log as one clean table by day, added to as log files arrive.

``<root>/samples`` holds every sample once under the day it was taken, whatever file brought it;
``<root>/set_aside`` names the samples without a user or a time. A load adds only what the two
tables lack, so a load may be repeated, or started again after it broke off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_DDL = (
    "sample_id BIGINT, work_date DATE, source_file STRING, host STRING, date_time TIMESTAMP_NTZ, "
    "user_name STRING, keyboard DOUBLE, mouse DOUBLE"
)
ASIDE_DDL = "source_file STRING, sample_id BIGINT"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived samples; a filter on ``work_date`` reads only the folders of those days."""
    columns = spark.createDataFrame([], ARCHIVE_DDL).columns
    return spark.read.schema(ARCHIVE_DDL).parquet(f"{root.rstrip('/')}/samples").select(*columns)


def add_to_archive(raw: DataFrame, root: str) -> None:
    """Add the samples of ``raw`` that the archive under ``root`` lacks; rows of one ``sample_id`` are copies.

    Only the days that ``raw`` touches are read to find out what is there.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    whole = F.col("user_name").isNotNull() & F.col("date_time").isNotNull()
    samples = raw.where(whole).withColumn("work_date", F.to_date("date_time"))
    # One day is written by a few tasks, not by every one; a day of any size is split among them.
    # Copies of a sample share its day and id, so they meet there and rows are shuffled only once.
    part = ["work_date", "part"]
    dealt = samples.withColumn("part", F.pmod(F.xxhash64("sample_id"), F.lit(8))).repartition(*part)
    new = dealt.dropDuplicates([*part, "sample_id"])
    stored = _stored(spark, f"{root}/samples", ARCHIVE_DDL)
    if stored is not None:
        days = F.broadcast(samples.select("work_date").distinct())
        known = stored.select("work_date", "sample_id").join(days, "work_date", "left_semi")
        new = new.join(known, ["work_date", "sample_id"], "left_anti").repartition(*part)
    columns = spark.createDataFrame([], ARCHIVE_DDL).columns
    new.select(*columns).write.mode("append").partitionBy("work_date").parquet(f"{root}/samples")

    aside = raw.where(~whole).select("source_file", "sample_id").dropDuplicates(["sample_id"])
    stored = _stored(spark, f"{root}/set_aside", ASIDE_DDL)
    if stored is not None:
        aside = aside.join(stored.select("sample_id"), "sample_id", "left_anti").select("source_file", "sample_id")
    aside.write.mode("append").parquet(f"{root}/set_aside")
