"""Service operations: requests, run outcomes and exported files.

Queries over ``gen_requests`` (request events, possibly redelivered), ``run_log``
(earlier runs) and ``export_files``. Each is an aggregation or an anti-join
planned by Spark; mergeable states (request status, spec catalog) are kept as
upserts so batches can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksynth.session import new_folder, table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "gen_requests")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_log")


def outcome(status: Column) -> Column:
    return F.when(status == 200, "succeeded").when(status == 500, "failed").when(status.isNull(), "stopped")


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")) / 1e6


# ---------------------------------------------------------------- runs

RUN_STATUS_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS day,
       CASE WHEN status_code = 200 THEN 'succeeded' WHEN status_code = 500 THEN 'failed'
            WHEN status_code IS NULL THEN 'stopped' END AS outcome,
       count(*) AS runs, count(DISTINCT event_id) AS events
FROM run_log GROUP BY 1, 2
"""


def run_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and distinct events per calendar day of start and outcome."""
    r = runs(spark, data_dir)
    return (r.groupBy(F.to_date("started_at").alias("day"), outcome(F.col("status_code")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("runs"), F.countDistinct("event_id").alias("events")))


def run_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact run counts and approximate p50/p95/p99 durations in seconds per status code.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    the rank error is at most 1/accuracy of the group size whatever its size.
    """
    r = runs(spark, data_dir).filter(F.col("finished_at").isNotNull())
    d = seconds_between(F.col("started_at"), F.col("finished_at"))
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return (r.groupBy("status_code").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("status_code", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


FAILURE_REASONS_SQL = """
WITH f AS (
  SELECT CASE WHEN message IS NULL THEN NULL
              WHEN strpos(message, ': ') > 0 THEN trim(substr(message, strpos(message, ': ') + 2))
              ELSE message END AS reason, event_id, started_at
  FROM run_log WHERE status_code = 500
)
SELECT reason, count(*) AS runs, count(DISTINCT event_id) AS events, max(started_at) AS last_seen
FROM f GROUP BY reason
"""


def failure_reason(message: Column) -> Column:
    at = F.instr(message, ": ")
    return F.when(at > 0, F.trim(message.substr(at + 2, F.lit(1 << 30)))).otherwise(message)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs per reason (message text after the first ': ')."""
    r = runs(spark, data_dir).filter(F.col("status_code") == 500)
    return (r.groupBy(failure_reason(F.col("message")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("runs"), F.countDistinct("event_id").alias("events"),
                 F.max("started_at").alias("last_seen")))


# ---------------------------------------------------------------- request status (upsert)

def status_batch(run_rows: DataFrame) -> DataFrame:
    """Fold runs into per-event status state: newest run (by started_at, then run_id),
    run count and whether any run succeeded."""
    newest = F.max(F.struct("started_at", "run_id", "status_code", "finished_at"))
    return (run_rows.groupBy("event_id")
            .agg(newest.alias("newest"), F.count(F.lit(1)).alias("runs"),
                 F.max((F.col("status_code") == 200).cast("int")).alias("ok")))


def merge_status(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of run state into the status state; the merge is associative and
    commutative, so batches can arrive in any order."""
    both = state.unionByName(batch)
    return (both.groupBy("event_id")
            .agg(F.max("newest").alias("newest"), F.sum("runs").alias("runs"), F.max("ok").alias("ok")))


def status_view(state: DataFrame) -> DataFrame:
    return state.select("event_id", F.col("newest.run_id").alias("run_id"),
                        outcome(F.col("newest.status_code")).alias("status"),
                        F.col("newest.finished_at").alias("finished_at"), F.col("runs").cast("long").alias("runs"),
                        F.coalesce(F.col("ok") == 1, F.lit(False)).alias("ever_succeeded"))


REQUEST_STATUS_UPSERT_SQL = """
SELECT event_id,
       arg_max(run_id, (started_at, run_id)) AS run_id,
       CASE WHEN arg_max(status_code, (started_at, run_id)) = 200 THEN 'succeeded'
            WHEN arg_max(status_code, (started_at, run_id)) = 500 THEN 'failed' ELSE 'stopped' END AS status,
       arg_max(finished_at, (started_at, run_id)) AS finished_at,
       count(*) AS runs,
       coalesce(bool_or(status_code = 200), false) AS ever_succeeded
FROM run_log GROUP BY event_id
"""


def upsert_status(spark: SparkSession, run_rows: DataFrame, state_path: str | None, out_path: str) -> str:
    """Merge new runs into the status table at ``state_path`` (None for an empty table) and
    write the new version to ``out_path``; returns ``out_path``."""
    batch = status_batch(run_rows)
    merged = batch if state_path is None else merge_status(spark.read.parquet(state_path), batch)
    merged.write.parquet(out_path)
    return out_path


def request_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every request: the run log upserted into a status table keyed by event_id.

    The table is written under the shared work folder; merging the run log in
    batches, in any order, gives the same rows.
    """
    path = upsert_status(spark, runs(spark, data_dir), None, new_folder(spark, "request-status"))
    return status_view(spark.read.parquet(path))


# ---------------------------------------------------------------- requests

REQUEST_DEDUPE_SQL = """
SELECT event_id, min(received_at) AS received_at, min(source) AS source, min(config_file) AS config_file,
       min(output_loc) AS output_loc, count(*) AS deliveries, min(arrived_at) AS first_arrived_at
FROM gen_requests GROUP BY event_id
"""


def dedupe_requests(reqs: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies repeat the whole row, so any copy's values serve."""
    return (reqs.groupBy("event_id")
            .agg(F.min("received_at").alias("received_at"), F.min("source").alias("source"),
                 F.min("config_file").alias("config_file"), F.min("output_loc").alias("output_loc"),
                 F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrived_at")))


def request_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered request events collapsed to one row each, with their delivery count."""
    return dedupe_requests(requests(spark, data_dir))


REQUEST_LATENESS_SQL = """
SELECT event_id,
       (epoch_us(min(arrived_at)) - epoch_us(min(received_at))) / 1e6 AS lateness_s,
       (epoch_us(min(arrived_at)) - epoch_us(min(received_at))) / 1e6 > 3600 AS late
FROM gen_requests GROUP BY event_id
"""


def request_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from request time to first arrival, and whether that exceeds an hour."""
    d = dedupe_requests(requests(spark, data_dir))
    lateness = seconds_between(F.col("received_at"), F.col("first_arrived_at"))
    return d.select("event_id", lateness.alias("lateness_s"), (lateness > 3600).alias("late"))


TOP_REQUESTED_SPECS_SQL = """
WITH c AS (
  SELECT config_file, count(DISTINCT event_id) AS requests FROM gen_requests
  WHERE config_file IS NOT NULL AND config_file <> '' GROUP BY config_file
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, config_file) AS INTEGER) AS rank, config_file, requests
FROM c ORDER BY requests DESC, config_file LIMIT 10
"""


def top_requested_specs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` spec locations with the most distinct request events (ties by name)."""
    r = requests(spark, data_dir)
    counts = (r.filter(F.col("config_file").isNotNull() & (F.col("config_file") != ""))
              .groupBy("config_file").agg(F.countDistinct("event_id").alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("config_file")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("requests").desc(), F.col("config_file"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "config_file", "requests")


def split_location(loc: Column) -> tuple[Column, Column, Column]:
    """(scheme, bucket, prefix) of a destination: ``s3://bucket/prefix`` in any case, or a local folder."""
    is_s3 = F.lower(loc).startswith("s3://")
    rest = F.substring(loc, 6, 1 << 30)
    bucket = F.substring_index(rest, "/", 1)
    slash = F.instr(rest, "/")
    after = F.when(slash > 0, rest.substr(slash + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    s3_prefix = F.regexp_replace(after, "^/+|/+$", "")
    local = F.regexp_replace(loc, "/+$", "")
    local = F.when(local == "", F.lit(".")).otherwise(local)
    return (F.when(is_s3, "s3").otherwise("file"), F.when(is_s3, bucket), F.when(is_s3, s3_prefix).otherwise(local))


PARSE_OUTPUT_LOCATIONS_SQL = """
WITH l AS (SELECT DISTINCT output_loc FROM gen_requests WHERE output_loc IS NOT NULL),
s AS (SELECT output_loc, lower(output_loc) LIKE 's3://%' AS is_s3, substr(output_loc, 6) AS rest FROM l)
SELECT output_loc,
       CASE WHEN is_s3 THEN 's3' ELSE 'file' END AS scheme,
       CASE WHEN is_s3 THEN split_part(rest, '/', 1) END AS bucket,
       CASE WHEN is_s3 THEN regexp_replace(CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) ELSE '' END,
                                           '^/+|/+$', '', 'g')
            ELSE coalesce(nullif(regexp_replace(output_loc, '/+$', ''), ''), '.') END AS prefix
FROM s
"""


def parse_output_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct requested destination split into scheme, bucket and prefix."""
    locs = requests(spark, data_dir).select("output_loc").filter(F.col("output_loc").isNotNull()).distinct()
    scheme, bucket, prefix = split_location(F.col("output_loc"))
    return locs.select("output_loc", scheme.alias("scheme"), bucket.alias("bucket"), prefix.alias("prefix"))


# ---------------------------------------------------------------- exported files

RUNS_WITHOUT_OUTPUT_SQL = """
SELECT 'missing_file' AS kind, run_id AS id FROM run_log r
WHERE status_code = 200 AND NOT EXISTS (SELECT 1 FROM export_files f WHERE f.run_id = r.run_id)
UNION ALL
SELECT 'orphan_file' AS kind, file_id AS id FROM export_files f
WHERE f.run_id IS NULL OR NOT EXISTS (SELECT 1 FROM run_log r WHERE r.run_id = f.run_id)
"""


def runs_without_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs with no exported file, and exported files with no known run (anti-joins)."""
    r = runs(spark, data_dir)
    files = table(spark, data_dir, "export_files").select("file_id", "run_id")
    missing = (r.filter(F.col("status_code") == 200).select("run_id")
               .join(files.select("run_id").filter(F.col("run_id").isNotNull()), "run_id", "left_anti")
               .select(F.lit("missing_file").alias("kind"), F.col("run_id").alias("id")))
    orphan = (files.join(r.select("run_id"), "run_id", "left_anti")
              .select(F.lit("orphan_file").alias("kind"), F.col("file_id").alias("id")))
    return missing.unionByName(orphan)
