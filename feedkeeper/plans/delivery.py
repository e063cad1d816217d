"""Delivery and liveness jobs over the publish and processed ledgers.

Each job takes the folder holding the feed's tables and returns a DataFrame.
Jobs that judge liveness take ``as_of``; by default it is the newest publish
time in the ledger, which is what a monitor looking at the latest data sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.ledger import age_seconds
from feedkeeper.operators import delivery as counts
from feedkeeper.operators import liveness, rates
from feedkeeper.operators.customers import customer_report as _customer_report
from feedkeeper.operators.quality import delivery_lags as _lags
from feedkeeper.operators.quality import id_reconciliation as _reconcile
from feedkeeper.operators.quality import published_not_curated as _not_curated
from feedkeeper.session import job_folder
from feedkeeper.sources.curated import extract_id_country
from feedkeeper.sources.ledger import parse_publish_ledger as _parse_ledger
from feedkeeper.sources.ledger import processed_lines
from feedkeeper.sources.tables import load_table, load_table_if_any


PROCESSED_LEDGER = "host string, processed_file string, line_no long, line string"


def ledger(spark: SparkSession, tables_dir: str, keep_blank: bool = False) -> DataFrame:
    return _parse_ledger(load_table(spark, tables_dir, "publish_ledger"), keep_blank=keep_blank)


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the processed ledger, which may not exist yet."""
    return processed_lines(load_table_if_any(spark, tables_dir, "processed_ledger", PROCESSED_LEDGER))


def parse_publish_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines parsed into id, status and publish time."""
    return ledger(spark, tables_dir)


def read_processed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed-ledger records, one per line with an id field."""
    return processed(spark, tables_dir).where("is_record").drop("is_record")


def published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records per day, failures included."""
    return counts.published_count(ledger(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful and failed publish attempts per day."""
    return counts.status_counts(ledger(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger records per day and status."""
    return counts.status_distribution(ledger(spark, tables_dir))


def latest_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last record of each producer host and day."""
    return counts.latest_publish(ledger(spark, tables_dir))


def processed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed records per day and whether cleansing has started."""
    return counts.processed_count(processed(spark, tables_dir))


def transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily transfer report: published, succeeded, failed, latest stamp, processed."""
    return counts.transfer_report(ledger(spark, tables_dir), read_processed_ledger(spark, tables_dir))


def compact_timestamp_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publish time as a compact stamp and day key, and back."""
    return counts.compact_timestamp_keys(ledger(spark, tables_dir))


def rewrite_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ledger rows rendered back into canonical ledger lines."""
    return counts.rewrite_ledger_lines(ledger(spark, tables_dir))


def ledger_by_status(spark: SparkSession, tables_dir: str, status: str = "FAILURE") -> DataFrame:
    """Parsed ledger rows with exactly the given status."""
    return counts.filter_status(ledger(spark, tables_dir), status)


def daily_publish_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, first and last time and publish rate per host and day."""
    return counts.daily_publish_rate(ledger(spark, tables_dir))


def ledger_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped on another day than their ledger file."""
    return counts.ledger_day_mismatch(ledger(spark, tables_dir))


def record_age_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each record to the next of its host and day."""
    return liveness.record_ages(ledger(spark, tables_dir))


def publish_gap_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps under 2 s, from 2 to 10 s and over 10 s, per host and day.

    Every host and day with a timed record gets a row, zeros included.
    """
    parsed = ledger(spark, tables_dir)
    ages = liveness.record_ages(parsed)
    return liveness.gap_buckets(ages)


def feed_stall_periods(spark: SparkSession, tables_dir: str, idle_after: int = 10) -> DataFrame:
    """Every gap longer than the idle threshold and when the feed turned idle."""
    return liveness.stall_periods(liveness.record_ages(ledger(spark, tables_dir)), idle_after)


def feed_liveness_as_of(spark: SparkSession, tables_dir: str, as_of=None,
                        idle_after: int = 10) -> DataFrame:
    """Per producer host, whether its feed is streaming at ``as_of``."""
    parsed = ledger(spark, tables_dir, keep_blank=True)
    return liveness.feed_liveness(parsed, as_of, idle_after).select("host", "latest_at", "age_seconds", "status")


def etl_readiness_gate(spark: SparkSession, tables_dir: str, as_of=None, fresh_below: int = 2,
                       idle_after: int = 10) -> DataFrame:
    """Per producer host, whether cleansing may claim landed data at ``as_of``."""
    parsed = ledger(spark, tables_dir, keep_blank=True)
    return liveness.etl_gate(parsed, as_of, fresh_below, idle_after).select(
        "host", "latest_at", "age_seconds", "ready")


def hourly_publish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, successes and failures per producer host, day and hour: the publish rate chart."""
    return counts.hourly_publish_counts(ledger(spark, tables_dir))


def publish_rate_changes(spark: SparkSession, tables_dir: str, idle_after: int = 10) -> DataFrame:
    """When each producer's publish rate changed, and from what to what, apart from stalls."""
    return rates.rate_changes(record_age_seconds(spark, tables_dir), idle_after)


def publish_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of the seconds between a producer's records, by day, week and month.

    The gap counts of each host and day are stored first; all periods are made from them.
    """
    daily = job_folder(spark, "daily-gaps")
    rates.daily_gap_counts(record_age_seconds(spark, tables_dir)).write.parquet(daily)
    return rates.gap_quantiles(spark.read.parquet(daily))


def feed_status_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liveness and readiness of the producer feed at every monitor check."""
    ticks = load_table(spark, tables_dir, "monitor_ticks")
    return liveness.status_at_ticks(ticks, ledger(spark, tables_dir))


def published_not_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger day, ids published successfully that no curated record carries."""
    curated = extract_id_country(load_table(spark, tables_dir, "curated_lines"))
    return _not_curated(ledger(spark, tables_dir), curated)


def delivery_lag_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and customer id, the seconds from its successful publish to its first curated record."""
    return _lags(ledger(spark, tables_dir), load_table(spark, tables_dir, "curated_stamps"))


def id_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: publish outcomes against curated records."""
    curated = extract_id_country(load_table(spark, tables_dir, "curated_lines"))
    return _reconcile(ledger(spark, tables_dir), curated)


def monitor_day_dashboard(spark: SparkSession, tables_dir: str, as_of=None,
                          idle_after: int = 10) -> DataFrame:
    """The monitor page per day: liveness at ``as_of``, delivery and customer figures.

    The three per-day summaries are each one row per day, so joining them is
    cheap whatever the size of the ledgers and curated folders.
    """
    parsed = ledger(spark, tables_dir, keep_blank=True)
    if as_of is None:
        # Every record is at or before the newest publish time, so each day's latest is its maximum.
        latest = F.max("published_at").alias("_latest")
        at = parsed.agg(F.max("published_at")).scalar()
    else:
        at = F.lit(as_of).cast("timestamp")
        latest = F.max(F.when(F.col("published_at") <= at, F.col("published_at"))).alias("_latest")
    # Liveness is one more aggregate of the same ledger pass.
    transfer = counts.transfer_report(parsed, processed(spark, tables_dir), extra_aggs=[latest])
    status = liveness.liveness_status(age_seconds("_latest", at), idle_after)
    transfer = transfer.withColumn("status", status).drop("_latest")
    curated = load_table(spark, tables_dir, "curated_lines")
    customers = _customer_report(extract_id_country(curated))
    # A folder without a readable record still counts as a day.
    folders = curated.select(F.regexp_extract("day_dir", "([0-9]{8})$", 1).alias("load_day")).distinct()
    days = transfer.join(folders.join(customers, "load_day", "left"), "load_day", "full_outer")
    zero = F.lit(0).cast("long")
    return days.select(
        "load_day",
        F.coalesce("status", F.lit("Not Streaming Now")).alias("status"),
        *[F.coalesce(c, zero).alias(c) for c in ("published", "succeeded", "failed")],
        "latest_stamp",
        F.coalesce("processed", zero).alias("processed"),
        *[F.coalesce(c, zero).alias(c) for c in ("unique_ids", "unique_countries")],
        "most_country", "least_country",
        *[F.coalesce(c, zero).alias(c) for c in ("males", "females")],
    )


# Expected results as DuckDB SQL over the same tables. The parsed ledger, written once
# and used by the ledger figures below.
PARSED_PUBLISH_LEDGER_SQL = r"""
WITH stripped AS (
  SELECT host, ledger_file, line_no, regexp_replace(line, '\r$', '') AS t FROM publish_ledger
), matched AS (
  SELECT host, substr(ledger_file, 1, 8) AS load_day, line_no AS seq,
         regexp_full_match(t, '\[id\]=(.*):([^:]*):([0-9]{14})', 's') AS ok,
         regexp_extract(t, '^\[id\]=(.*):([^:]*):([0-9]{14})$', 1, 's') AS g_id,
         regexp_extract(t, '^\[id\]=(.*):([^:]*):([0-9]{14})$', 2, 's') AS g_status,
         regexp_extract(t, '^\[id\]=(.*):([^:]*):([0-9]{14})$', 3, 's') AS g_stamp
  FROM stripped WHERE t <> ''
)
SELECT host, load_day, seq,
       CASE WHEN ok AND g_id NOT IN ('None', '') THEN g_id END AS id,
       CASE WHEN ok THEN g_status END AS status,
       CASE WHEN ok THEN try_strptime(g_stamp, '%Y%m%d%H%M%S') END AS published_at
FROM matched
"""

PROCESSED_LEDGER_LINES_SQL = r"""
SELECT host, substr(processed_file, 1, 8) AS load_day, line_no,
       (line_no <> 1 AND line <> '' AND line <> 'ID:STATUS:TIMESTAMP') AS is_record,
       CASE WHEN line_no <> 1 AND line <> '' AND line <> 'ID:STATUS:TIMESTAMP'
                 AND string_split(line, ':')[1] <> '' THEN string_split(line, ':')[1] END AS id,
       CASE WHEN line_no <> 1 AND line <> '' AND line <> 'ID:STATUS:TIMESTAMP'
            THEN string_split(line, ':')[2] END AS status,
       CASE WHEN line_no <> 1 AND line <> '' AND line <> 'ID:STATUS:TIMESTAMP'
            THEN string_split(line, ':')[3] END AS processed_stamp
FROM processed_ledger
"""

PUBLISHED_COUNT_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL})
SELECT load_day, count(id) AS published FROM ledger GROUP BY load_day
"""

STATUS_COUNTS_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL})
SELECT load_day,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILURE') AS failed
FROM ledger GROUP BY load_day
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL})
SELECT load_day, status, count(*) AS records FROM ledger GROUP BY load_day, status
"""

LATEST_PUBLISH_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY host, load_day ORDER BY published_at DESC, seq DESC) AS rn
  FROM ledger WHERE published_at IS NOT NULL
)
SELECT host, load_day, id AS latest_id, status AS latest_status, published_at AS latest_at,
       strftime(published_at, '%Y%m%d%H%M%S') AS latest_stamp
FROM ranked WHERE rn = 1
"""

READ_PROCESSED_LEDGER_SQL = f"""
SELECT host, load_day, line_no, id, status, processed_stamp
FROM ({PROCESSED_LEDGER_LINES_SQL}) WHERE is_record
"""

PROCESSED_COUNT_SQL = f"""
SELECT load_day, count(id) AS processed, count(id) > 0 AS started
FROM ({PROCESSED_LEDGER_LINES_SQL}) GROUP BY load_day
"""

TRANSFER_REPORT_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
pub AS (
  SELECT load_day, count(id) AS published,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILURE') AS failed,
         strftime(max(published_at), '%Y%m%d%H%M%S') AS latest_stamp
  FROM ledger GROUP BY load_day
),
proc AS (SELECT load_day, count(id) AS processed FROM ({PROCESSED_LEDGER_LINES_SQL}) WHERE is_record GROUP BY load_day)
SELECT coalesce(pub.load_day, proc.load_day) AS load_day,
       coalesce(published, 0) AS published, coalesce(succeeded, 0) AS succeeded,
       coalesce(failed, 0) AS failed, latest_stamp, coalesce(processed, 0) AS processed
FROM pub FULL OUTER JOIN proc ON pub.load_day = proc.load_day
"""

PARSE_PUBLISH_LEDGER_SQL = PARSED_PUBLISH_LEDGER_SQL

LEDGER_BY_STATUS_SQL = f"""
SELECT * FROM ({PARSED_PUBLISH_LEDGER_SQL}) WHERE status = 'FAILURE'
"""

DAILY_PUBLISH_RATE_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
agg AS (
  SELECT host, load_day, count(*) AS records, min(published_at) AS first_at, max(published_at) AS last_at
  FROM ledger WHERE published_at IS NOT NULL GROUP BY host, load_day
)
SELECT host, load_day, records, first_at, last_at,
       (epoch(last_at) - epoch(first_at))::BIGINT AS elapsed_seconds,
       CASE WHEN epoch(last_at) > epoch(first_at)
            THEN (records - 1) / (epoch(last_at) - epoch(first_at)) END AS rate
FROM agg
"""

LEDGER_DAY_MISMATCH_SQL = f"""
SELECT host, load_day, seq, id, published_at, strftime(published_at, '%Y%m%d') AS stamp_day
FROM ({PARSED_PUBLISH_LEDGER_SQL})
WHERE published_at IS NOT NULL AND strftime(published_at, '%Y%m%d') <> load_day
"""

COMPACT_TIMESTAMP_KEYS_SQL = f"""
SELECT DISTINCT published_at, strftime(published_at, '%Y%m%d%H%M%S') AS stamp,
       strftime(published_at, '%Y%m%d') AS day_key,
       strptime(strftime(published_at, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') AS round_trip
FROM ({PARSED_PUBLISH_LEDGER_SQL}) WHERE published_at IS NOT NULL
"""

REWRITE_LEDGER_LINES_SQL = f"""
SELECT host, load_day, seq,
       '[id]=' || coalesce(id, '') || ':' || status || ':' || strftime(published_at, '%Y%m%d%H%M%S') AS line
FROM ({PARSED_PUBLISH_LEDGER_SQL}) WHERE status IS NOT NULL AND published_at IS NOT NULL
"""

RECORD_AGE_SECONDS_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
nxt AS (
  SELECT host, load_day, seq, published_at,
         lead(published_at) OVER (PARTITION BY host, load_day ORDER BY published_at, seq) AS next_at
  FROM ledger WHERE published_at IS NOT NULL
)
SELECT host, load_day, seq, published_at, next_at,
       (epoch(next_at) - epoch(published_at))::BIGINT AS gap_seconds
FROM nxt
"""

PUBLISH_GAP_BUCKETS_SQL = f"""
SELECT host, load_day,
       count(*) FILTER (WHERE gap_seconds < 2) AS under_2s,
       count(*) FILTER (WHERE gap_seconds BETWEEN 2 AND 10) AS from_2_to_10s,
       count(*) FILTER (WHERE gap_seconds > 10) AS over_10s
FROM ({RECORD_AGE_SECONDS_SQL}) GROUP BY host, load_day
"""

FEED_STALL_PERIODS_SQL = f"""
SELECT host, load_day, published_at AS stall_start, next_at AS stall_end, gap_seconds,
       published_at + INTERVAL 11 SECOND AS idle_from
FROM ({RECORD_AGE_SECONDS_SQL}) WHERE gap_seconds > 10
"""

FEED_LIVENESS_AS_OF_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
ref AS (SELECT max(published_at) AS as_of FROM ledger),
latest AS (
  SELECT host, max(published_at) FILTER (WHERE published_at <= (SELECT as_of FROM ref)) AS latest_at
  FROM ledger GROUP BY host
)
SELECT host, latest_at,
       (epoch((SELECT as_of FROM ref)) - epoch(latest_at))::BIGINT AS age_seconds,
       CASE WHEN epoch((SELECT as_of FROM ref)) - epoch(latest_at) <= 10
            THEN 'Streaming Now' ELSE 'Not Streaming Now' END AS status
FROM latest
"""

ETL_READINESS_GATE_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
ref AS (SELECT max(published_at) AS as_of FROM ledger),
latest AS (
  SELECT host, max(published_at) FILTER (WHERE published_at <= (SELECT as_of FROM ref)) AS latest_at
  FROM ledger GROUP BY host
),
aged AS (
  SELECT host, latest_at, (epoch((SELECT as_of FROM ref)) - epoch(latest_at))::BIGINT AS age_seconds
  FROM latest
)
SELECT host, latest_at, age_seconds,
       coalesce(age_seconds < 2 OR age_seconds > 10, true) AS ready
FROM aged
"""

FEED_STATUS_AT_TICKS_SQL = f"""
WITH ledger AS ({PARSED_PUBLISH_LEDGER_SQL}),
ev AS (SELECT host, published_at FROM ledger WHERE published_at IS NOT NULL),
ticks AS (SELECT tick_id, host, as_of, timezone('UTC', as_of) AS at FROM monitor_ticks),
joined AS (
  SELECT t.tick_id, t.host, t.at AS as_of, e.published_at AS latest_at,
         (floor(epoch(t.at)) - epoch(e.published_at))::BIGINT AS age_seconds
  FROM ticks t ASOF LEFT JOIN ev e ON t.host = e.host AND e.published_at <= t.at
)
SELECT tick_id, host, as_of, latest_at, age_seconds,
       CASE WHEN age_seconds <= 10 THEN 'Streaming Now' ELSE 'Not Streaming Now' END AS status,
       coalesce(age_seconds < 2 OR age_seconds > 10, true) AS ready
FROM joined
"""

DELIVERY_LAG_BY_ID_SQL = f"""
WITH sent AS (
  SELECT load_day, id, min(published_at) AS published_at FROM ({PARSED_PUBLISH_LEDGER_SQL})
  WHERE status = 'SUCCESS' AND published_at IS NOT NULL AND id IS NOT NULL GROUP BY load_day, id
), lags AS (
  SELECT load_day, s.id, published_at, min(timezone('UTC', processed_at)) AS curated_at
  FROM sent s LEFT JOIN curated_stamps c ON c.id = s.id AND timezone('UTC', processed_at) >= published_at
  GROUP BY load_day, s.id, published_at
)
SELECT *, (floor(epoch(curated_at)) - epoch(published_at))::BIGINT AS lag_seconds FROM lags
"""

HOURLY_PUBLISH_COUNTS_SQL = f"""
SELECT host, load_day, date_trunc('hour', published_at) AS hour, count(*) AS records,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILURE') AS failed
FROM ({PARSED_PUBLISH_LEDGER_SQL}) WHERE published_at IS NOT NULL
GROUP BY host, load_day, date_trunc('hour', published_at)
"""
