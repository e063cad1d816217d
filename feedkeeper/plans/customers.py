"""Customer statistics jobs over the curated daily folders.

Each job takes the folder holding the feed's tables and returns a DataFrame;
``curated_lines`` holds the lines of every curated file with its day folder,
file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import customers as stats
from feedkeeper.operators import returning
from feedkeeper.operators.extracts import consolidate, extract_checksums
from feedkeeper.session import job_folder
from feedkeeper.sources.curated import extract_id_country as _extract
from feedkeeper.sources.curated import read_curated_records, record_lines
from feedkeeper.sources.tables import load_table


def curated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extract(load_table(spark, tables_dir, "curated_lines"))


def extract_id_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, country and gender of every curated line, read by key name."""
    return curated_rows(spark, tables_dir)


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customer ids per curated day."""
    return stats.distinct_ids(curated_rows(spark, tables_dir))


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct countries per curated day."""
    return stats.distinct_countries(curated_rows(spark, tables_dir))


def country_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country per curated day."""
    return stats.country_histogram(curated_rows(spark, tables_dir))


def most_frequent_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commonest country of each day; the first seen wins a tie."""
    return stats.most_frequent_country(curated_rows(spark, tables_dir))


def least_frequent_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rarest country of each day; the first seen wins a tie."""
    return stats.least_frequent_country(curated_rows(spark, tables_dir))


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female records per day, by the gender field."""
    return stats.gender_counts(curated_rows(spark, tables_dir))


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids and countries and the extreme countries of each curated file."""
    return stats.file_profile(curated_rows(spark, tables_dir))


def customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily customer report: ids, countries, extremes and genders."""
    return stats.customer_report(curated_rows(spark, tables_dir))


def curated_processed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed records per day counted from the curated records themselves."""
    rows = curated_rows(spark, tables_dir)
    return (rows.groupBy("load_day").agg(F.count("id").alias("processed"))
                .withColumn("started", F.col("processed") > 0))


def gender_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Male' and 'Female' as whole words anywhere in each day's curated text."""
    lines = record_lines(load_table(spark, tables_dir, "curated_lines"))
    return stats.gender_word_counts(lines)


def approx_distinct_ids_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per day, from a fixed-size sketch."""
    return stats.approx_distinct_ids(curated_rows(spark, tables_dir))


def returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, returning and lost customers between each week and every later one.

    A sketch of each day's ids is stored first; the weeks are made from them. With
    :mod:`feedkeeper.operators.returning`, stored sketches compare any other periods.
    """
    daily = job_folder(spark, "daily-ids")
    returning.daily_sketches(curated_rows(spark, tables_dir)).write.parquet(daily)
    weeks = returning.period_sketches(spark.read.parquet(daily), returning.week_of())
    return returning.compare_periods(weeks, weeks).withColumnsRenamed({"earlier": "earlier_week", "later": "later_week"})


def read_curated_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Curated records of one day, or of all days, by field name."""
    return read_curated_records(load_table(spark, tables_dir, "curated_lines"), day)


def consolidate_day_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one extract per day of all its curated lines, replacing that day's last one.

    The extracts go to ``out_dir`` (a fresh folder under the checkpoint root by
    default). Returns the lines read back from them, with the file each came from.
    """
    out_dir = out_dir or job_folder(spark, "day-extracts")
    lines = record_lines(load_table(spark, tables_dir, "curated_lines"))
    return consolidate(spark, lines, out_dir)


def day_extract_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day extract's number of lines and a hash of its content, to tell a replaced extract from the last one."""
    return extract_checksums(record_lines(load_table(spark, tables_dir, "curated_lines")))


# Expected results as DuckDB SQL over the same tables: a whole-word occurrence is a
# token equal to the word when text is split at every non-word character.
GENDER_WORD_COUNTS_SQL = r"""
SELECT regexp_extract(day_dir, '([0-9]{8})$', 1) AS load_day,
       sum(len(list_filter(regexp_split_to_array(line, '[^\p{L}\p{N}_]+'), lambda x: x = 'Male')))::BIGINT
           AS male_words,
       sum(len(list_filter(regexp_split_to_array(line, '[^\p{L}\p{N}_]+'), lambda x: x = 'Female')))::BIGINT
           AS female_words
FROM curated_lines
WHERE suffix(file_name, '.json')
GROUP BY 1
"""
