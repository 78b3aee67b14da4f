"""Run-state polls: what the run job sees of each run.

``job_runs`` holds one row per poll of a run (``run_id, job_id, polled_at,
received_at, life_cycle_state, result_state, cluster_id``).  Rows may
arrive late and exact repeats occur; every result here is defined by
``polled_at`` order, never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.logs import has_message
from saldo.operators.intervals import overlapping_pairs, interval_join
from saldo.operators.running import running
from saldo.plans.logs import (LINE_TEMPLATE_SQL, first_deliveries, log_error_lines,
                              with_template)
from saldo.tables import read_table

FINAL_STATES = ("TERMINATED", "INTERNAL_ERROR")
CLIENT_TIMEOUT_S = 7200
LATE_POLL_S = 600


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds included."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def run_outcomes(job_runs: DataFrame) -> DataFrame:
    """One row per run: job, first and last poll, distinct polls, latest
    state and result, and whether it ended and succeeded."""
    last = F.max_by(F.struct("life_cycle_state", "result_state"), "polled_at")
    agg = job_runs.groupBy("run_id").agg(
        F.max_by("job_id", "polled_at").alias("job_id"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count_distinct("polled_at").alias("polls"),
        last.alias("__last"))
    is_final = F.col("__last.life_cycle_state").isin(*FINAL_STATES)
    return agg.select(
        "run_id", "job_id", "first_polled_at", "last_polled_at", "polls",
        F.col("__last.life_cycle_state").alias("last_life_cycle_state"),
        F.col("__last.result_state").alias("last_result_state"),
        is_final.alias("is_final"),
        (is_final & F.coalesce(F.col("__last.result_state") == "SUCCESS",
                               F.lit(False))).alias("succeeded"))


def run_durations(job_runs: DataFrame) -> DataFrame:
    """Runs with a TERMINATED poll: first RUNNING poll (or first poll) to
    first TERMINATED poll, with that poll's result."""
    state = F.col("life_cycle_state")
    term_at = F.when(state == "TERMINATED", F.col("polled_at"))
    agg = job_runs.groupBy("run_id").agg(
        F.max_by("job_id", "polled_at").alias("job_id"),
        F.min(F.when(state == "RUNNING", F.col("polled_at"))).alias("__run"),
        F.min("polled_at").alias("__first"),
        F.min(term_at).alias("ended_at"),
        F.min_by(F.when(state == "TERMINATED", F.col("result_state")),
                 term_at).alias("result_state"))
    started = F.coalesce("__run", "__first")
    return agg.where(F.col("ended_at").isNotNull()).select(
        "run_id", "job_id", started.alias("started_at"), "ended_at",
        seconds_between(started, F.col("ended_at")).alias("duration_s"),
        "result_state")


def run_timeouts(job_runs: DataFrame, timeout_s: int = CLIENT_TIMEOUT_S
                 ) -> DataFrame:
    """Runs with no final state within ``timeout_s`` of their first poll."""
    final = F.when(F.col("life_cycle_state").isin(*FINAL_STATES),
                   F.col("polled_at"))
    agg = job_runs.groupBy("run_id").agg(
        F.max_by("job_id", "polled_at").alias("job_id"),
        F.min("polled_at").alias("first_polled_at"),
        F.min(final).alias("final_at"))
    limit = F.timestamp_add("SECOND", F.lit(timeout_s), F.col("first_polled_at"))
    return agg.where(F.col("final_at").isNull() | (F.col("final_at") > limit))


def job_failure_rate(outcomes: DataFrame) -> DataFrame:
    """Per job: runs, runs that ended, ended runs that did not succeed."""
    final = F.col("is_final")
    agg = outcomes.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(final, 1)).alias("final_runs"),
        F.count(F.when(final & ~F.col("succeeded"), 1)).alias("failed"))
    return agg.withColumn("failure_rate", F.when(
        F.col("final_runs") > 0, F.col("failed") / F.col("final_runs")))


def distinct_polls(job_runs: DataFrame) -> DataFrame:
    """One row per (run_id, polled_at): exact repeats removed."""
    return job_runs.dropDuplicates(["run_id", "polled_at"])


def run_state_transitions(job_runs: DataFrame) -> DataFrame:
    """Counts of state changes between consecutive distinct polls of a run.

    The window is per run, a group bounded by the polls of one run."""
    polls = distinct_polls(job_runs).select("run_id", "polled_at",
                                            "life_cycle_state")
    prev = F.lag("life_cycle_state").over(
        Window.partitionBy("run_id").orderBy("polled_at"))
    t = polls.select(prev.alias("from_state"),
                     F.col("life_cycle_state").alias("to_state"))
    return (t.where(F.col("from_state").isNotNull()
                    & (F.col("from_state") != F.col("to_state")))
            .groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions")))


def run_clusters(job_runs: DataFrame) -> DataFrame:
    """``run_id, cluster_id``: the cluster of the run's latest poll that
    names one (null when none)."""
    has = F.col("cluster_id").isNotNull()
    return job_runs.groupBy("run_id").agg(
        F.max_by(F.col("cluster_id"), F.when(has, F.col("polled_at")))
        .alias("cluster_id"))


def runs_per_cluster_daily(job_runs: DataFrame) -> DataFrame:
    """Runs started and failed per cluster and calendar day."""
    o = run_outcomes(job_runs).join(run_clusters(job_runs), "run_id")
    return o.groupBy("cluster_id", F.to_date("first_polled_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("runs"),
             F.count(F.when(F.col("is_final") & ~F.col("succeeded"), 1))
             .alias("failed"))


def late_run_polls(job_runs: DataFrame, late_s: int = LATE_POLL_S
                   ) -> DataFrame:
    """Distinct polls received more than ``late_s`` seconds after taken."""
    delay = seconds_between("polled_at", "received_at")
    return (distinct_polls(job_runs)
            .where(F.col("received_at") > F.timestamp_add(
                "SECOND", F.lit(late_s), F.col("polled_at")))
            .select("run_id", "polled_at", "received_at", "life_cycle_state",
                    delay.alias("delay_s")))


def job_outages(job_runs: DataFrame) -> DataFrame:
    """Unbroken series of runs of a job that failed, each with the messages given
    and the end of the run that succeeded next (null if none yet)."""
    messages = job_runs.where("state_message <> ''").groupBy(F.col("run_id").alias("id")).agg(
        F.collect_set("state_message").alias("messages"))
    ended = run_outcomes(job_runs).where("is_final").select(
        "job_id", "run_id", "first_polled_at", "last_polled_at", "succeeded",
        F.col("succeeded").cast("long").alias("successes"))
    order = ["first_polled_at", "run_id"]
    # A series and the success after it share the number of earlier successes.
    series = running(ended, "job_id", order, ["successes"]).withColumn(
        "earlier", F.col("successes") - F.col("succeeded").cast("long"))
    failed = ~F.col("succeeded")
    return (series.join(messages, failed & (F.col("run_id") == F.col("id")), "left")
            .groupBy("job_id", "earlier").agg(
                F.min(F.when(failed, F.struct(*order))).alias("first"),
                F.count_if(failed).alias("failed_runs"),
                F.max(F.when(F.col("succeeded"), F.col("last_polled_at")))
                .alias("recovered_at"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("messages"))))
                .alias("messages"))
            .where("failed_runs > 0")
            .select("job_id", F.col("first.run_id").alias("first_run_id"), "failed_runs",
                    F.col("first.first_polled_at").alias("failed_from"), "recovered_at",
                    "messages"))


def failure_log_signals(job_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Kinds of log messages by how much more often runs failed whose cluster
    logged one (``lift``; null if no run failed)."""
    ended = run_outcomes(job_runs).where("is_final").select(
        F.col("run_id").alias("id"), (~F.col("succeeded")).alias("failed"))
    share = ended.agg(F.avg(F.col("failed").cast("int")).alias("share")).scalar()
    kind = ["level", "logger", "template"]
    seen = with_template(run_log_lines(job_runs, lines.where(has_message("line")))).select(
        "run_id", *kind).distinct()
    return seen.join(ended, F.col("run_id") == F.col("id")).groupBy(*kind).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed_runs")
    ).withColumn("lift", F.try_divide(F.col("failed_runs") / F.col("runs"), share))


def runs_of_unknown_jobs(job_runs: DataFrame, job_listing: DataFrame
                         ) -> DataFrame:
    """Runs whose job id is not a listed job id."""
    listed = job_listing.where(F.col("job_id").isNotNull()).select(
        F.col("job_id").alias("__jid")).distinct()
    per_run = job_runs.groupBy("run_id").agg(
        F.max_by("job_id", "polled_at").alias("job_id"),
        F.min("polled_at").alias("first_polled_at"))
    return per_run.join(listed, F.col("job_id") == F.col("__jid"), "left_anti")


def concurrent_run_violations(job_runs: DataFrame, job_listing: DataFrame
                              ) -> DataFrame:
    """Overlapping run pairs of jobs that allow one concurrent run."""
    single = (job_listing.where(F.col("settings.max_concurrent_runs") == 1)
              .select(F.col("job_id").alias("__jid")).distinct())
    runs = (run_outcomes(job_runs)
            .join(single, F.col("job_id") == F.col("__jid"), "left_semi")
            .select("job_id", "run_id", F.col("first_polled_at").alias("start"),
                    F.col("last_polled_at").alias("end")))
    pairs = overlapping_pairs(runs, "job_id", "run_id")
    return pairs.select("job_id", F.col("id_a").alias("run_id_a"),
                        F.col("id_b").alias("run_id_b"),
                        F.col("overlap_start"), F.col("overlap_end"))


def run_log_lines(job_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Log lines written by a run's cluster while the run was polled."""
    runs = (run_outcomes(job_runs).join(run_clusters(job_runs), "run_id")
            .where(F.col("cluster_id").isNotNull())
            .select("run_id", "cluster_id",
                    F.col("first_polled_at").alias("start"),
                    F.col("last_polled_at").alias("end")))
    j = interval_join(runs, lines, "cluster_id", "logged_at")
    return j.select("run_id", "cluster_id", "channel", "segment", "line_no",
                    "logged_at", "line")


def failed_run_last_error(job_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every failed run with the last error that its cluster had logged when
    the run ended, however old (null if none)."""
    messages = job_runs.groupBy(F.col("run_id").alias("id")).agg(
        F.max_by("state_message", "polled_at").alias("state_message"))
    failed = (run_outcomes(job_runs).where(F.col("is_final") & ~F.col("succeeded"))
              .join(run_clusters(job_runs), "run_id")
              .join(messages, F.col("run_id") == F.col("id")))
    error = F.struct("logged_at", "channel", "segment", "line_no", "line")
    errors = log_error_lines(lines).select(
        "cluster_id", F.col("logged_at").alias("at"), F.lit(0).alias("nth"),
        F.lit(None).cast("long").alias("run_id"), error.alias("error"))
    kind = errors.schema["error"].dataType
    ends = failed.where(F.col("cluster_id").isNotNull()).select(
        "cluster_id", F.col("last_polled_at").alias("at"), F.lit(1).alias("nth"),
        "run_id", F.lit(None).cast(kind).alias("error"))
    last = running(errors.union(ends), "cluster_id", ["at", "nth"], ["error"], "max")
    last = last.where("nth = 1").select(F.col("run_id").alias("of_run"), "error")
    return (failed.join(last, F.col("run_id") == F.col("of_run"), "left")
            .select("run_id", "job_id", "cluster_id", "last_polled_at",
                    "last_result_state", "state_message",
                    F.col("error.logged_at").alias("error_logged_at"),
                    F.col("error.line").alias("error_line")))


def cluster_load_timeline(job_runs: DataFrame) -> DataFrame:
    """``cluster_id, from_at, to_at, runs``: the periods in which a cluster
    carried the same number of runs, one or more."""
    spans = (run_outcomes(job_runs).join(run_clusters(job_runs), "run_id")
             .where("first_polled_at < last_polled_at"))
    change = lambda at, n: spans.select("cluster_id", F.col(at).alias("from_at"),
                                        F.lit(n).alias("runs"))
    changes = (change("first_polled_at", 1).union(change("last_polled_at", -1))
               .groupBy("cluster_id", "from_at").agg(F.sum("runs").alias("runs"))
               .where("runs <> 0"))
    load = running(changes, "cluster_id", ["from_at"], ["runs"])
    # A period ends at the cluster's next change, in its own hour or a later one.
    hour = F.date_trunc("hour", "from_at")
    starts = changes.groupBy("cluster_id", hour.alias("hour")).agg(
        F.min("from_at").alias("first"))
    following = starts.select(
        F.col("cluster_id").alias("of"), "hour",
        F.lead("first").over(Window.partitionBy("cluster_id").orderBy("hour"))
        .alias("following"))
    same_hour = Window.partitionBy("cluster_id", "hour").orderBy("from_at")
    return (load.withColumn("hour", hour)
            .withColumn("next", F.lead("from_at").over(same_hour)).alias("l")
            .join(following.alias("f"), (F.col("cluster_id") == F.col("of"))
                  & (F.col("l.hour") == F.col("f.hour")))
            .where("runs > 0")
            .select("cluster_id", "from_at",
                    F.coalesce("next", "following").alias("to_at"), "runs"))


# ------------------------------------------------------ table bindings

def _r(spark, d):
    return read_table(spark, d, "job_runs")


def failed_run_last_error_query(spark: SparkSession, d: str) -> DataFrame:
    return failed_run_last_error(
        _r(spark, d), first_deliveries(read_table(spark, d, "driver_logs")))


def cluster_load_timeline_query(spark: SparkSession, d: str) -> DataFrame:
    return cluster_load_timeline(_r(spark, d))


def run_outcomes_query(spark: SparkSession, d: str) -> DataFrame:
    return run_outcomes(_r(spark, d))


def run_durations_query(spark: SparkSession, d: str) -> DataFrame:
    return run_durations(_r(spark, d))


def run_timeouts_query(spark: SparkSession, d: str) -> DataFrame:
    return run_timeouts(_r(spark, d))


def job_failure_rate_query(spark: SparkSession, d: str) -> DataFrame:
    return job_failure_rate(run_outcomes(_r(spark, d)))


def run_state_transitions_query(spark: SparkSession, d: str) -> DataFrame:
    return run_state_transitions(_r(spark, d))


def runs_per_cluster_daily_query(spark: SparkSession, d: str) -> DataFrame:
    return runs_per_cluster_daily(_r(spark, d))


def late_run_polls_query(spark: SparkSession, d: str) -> DataFrame:
    return late_run_polls(_r(spark, d))


def runs_of_unknown_jobs_query(spark: SparkSession, d: str) -> DataFrame:
    return runs_of_unknown_jobs(_r(spark, d), read_table(spark, d, "job_listing"))


def concurrent_run_violations_query(spark: SparkSession, d: str) -> DataFrame:
    return concurrent_run_violations(_r(spark, d),
                                     read_table(spark, d, "job_listing"))


def run_log_lines_query(spark: SparkSession, d: str) -> DataFrame:

    lines = first_deliveries(read_table(spark, d, "driver_logs"))
    return run_log_lines(_r(spark, d), lines)


def job_outages_query(spark: SparkSession, d: str) -> DataFrame:
    return job_outages(read_table(spark, d, "scheduled_runs"))


def failure_log_signals_query(spark: SparkSession, d: str) -> DataFrame:
    return failure_log_signals(read_table(spark, d, "scheduled_runs"),
                               first_deliveries(read_table(spark, d, "driver_logs")))


# ------------------------------------------------------ SQL of the results

RUN_OUTCOMES_SQL = """
WITH a AS (
  SELECT run_id, arg_max(job_id, polled_at) AS job_id,
         min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
         count(DISTINCT polled_at) AS polls,
         arg_max(life_cycle_state, polled_at) AS last_life_cycle_state,
         arg_max(result_state, polled_at) AS last_result_state
  FROM job_runs GROUP BY run_id)
SELECT *, last_life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR') AS is_final,
       (last_life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR')
        AND coalesce(last_result_state = 'SUCCESS', false)) AS succeeded
FROM a"""

RUN_DURATIONS_SQL = """
WITH a AS (
  SELECT run_id, arg_max(job_id, polled_at) AS job_id,
         coalesce(min(polled_at) FILTER (WHERE life_cycle_state = 'RUNNING'),
                  min(polled_at)) AS started_at,
         min(polled_at) FILTER (WHERE life_cycle_state = 'TERMINATED') AS ended_at,
         arg_min(result_state, polled_at)
           FILTER (WHERE life_cycle_state = 'TERMINATED') AS result_state
  FROM job_runs GROUP BY run_id)
SELECT run_id, job_id, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       result_state
FROM a WHERE ended_at IS NOT NULL"""

RUN_TIMEOUTS_SQL = """
SELECT * FROM (
  SELECT run_id, arg_max(job_id, polled_at) AS job_id,
         min(polled_at) AS first_polled_at,
         min(polled_at) FILTER (WHERE life_cycle_state IN
           ('TERMINATED', 'INTERNAL_ERROR')) AS final_at
  FROM job_runs GROUP BY run_id)
WHERE final_at IS NULL OR final_at > first_polled_at + INTERVAL 7200 SECOND"""

JOB_FAILURE_RATE_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL})
SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE is_final) AS final_runs,
       count(*) FILTER (WHERE is_final AND NOT succeeded) AS failed,
       CASE WHEN count(*) FILTER (WHERE is_final) > 0
            THEN (count(*) FILTER (WHERE is_final AND NOT succeeded))::DOUBLE
                 / count(*) FILTER (WHERE is_final) END AS failure_rate
FROM o GROUP BY job_id"""

RUN_STATE_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT run_id, polled_at, life_cycle_state FROM job_runs),
t AS (SELECT lag(life_cycle_state) OVER (PARTITION BY run_id ORDER BY polled_at)
             AS from_state, life_cycle_state AS to_state FROM p)
SELECT from_state, to_state, count(*) AS transitions FROM t
WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY ALL"""

_RUN_CLUSTER = """(SELECT run_id, arg_max(cluster_id, polled_at)
     FILTER (WHERE cluster_id IS NOT NULL) AS cluster_id
   FROM job_runs GROUP BY run_id)"""

RUNS_PER_CLUSTER_DAILY_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL})
SELECT c.cluster_id, CAST(o.first_polled_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE o.is_final AND NOT o.succeeded) AS failed
FROM o JOIN {_RUN_CLUSTER} c USING (run_id) GROUP BY ALL"""

LATE_RUN_POLLS_SQL = """
SELECT DISTINCT run_id, polled_at, received_at, life_cycle_state,
       (epoch_us(received_at) - epoch_us(polled_at)) / 1e6 AS delay_s
FROM job_runs WHERE received_at > polled_at + INTERVAL 600 SECOND"""

RUNS_OF_UNKNOWN_JOBS_SQL = """
SELECT * FROM (
  SELECT run_id, arg_max(job_id, polled_at) AS job_id,
         min(polled_at) AS first_polled_at FROM job_runs GROUP BY run_id) r
WHERE NOT EXISTS (SELECT 1 FROM job_listing l WHERE l.job_id = r.job_id)"""

CONCURRENT_RUN_VIOLATIONS_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL}),
s AS (SELECT * FROM o WHERE job_id IN (
        SELECT job_id FROM job_listing WHERE settings.max_concurrent_runs = 1))
SELECT a.job_id, a.run_id AS run_id_a, b.run_id AS run_id_b,
       greatest(a.first_polled_at, b.first_polled_at) AS overlap_start,
       least(a.last_polled_at, b.last_polled_at) AS overlap_end
FROM s a JOIN s b ON a.job_id = b.job_id AND a.run_id < b.run_id
 AND a.first_polled_at <= b.last_polled_at AND b.first_polled_at <= a.last_polled_at"""

RUN_LOG_LINES_SQL = f"""
WITH o AS ({RUN_OUTCOMES_SQL}),
r AS (SELECT o.run_id, c.cluster_id, o.first_polled_at, o.last_polled_at
      FROM o JOIN {_RUN_CLUSTER} c USING (run_id) WHERE c.cluster_id IS NOT NULL),
f AS (SELECT cluster_id, channel, segment, min(arrived_at) AS arrived_at
      FROM driver_logs GROUP BY ALL),
l AS (SELECT d.* FROM driver_logs d JOIN f USING (cluster_id, channel, segment, arrived_at))
SELECT r.run_id, l.cluster_id, l.channel, l.segment, l.line_no, l.logged_at, l.line
FROM r JOIN l ON l.cluster_id = r.cluster_id
 AND l.logged_at BETWEEN r.first_polled_at AND r.last_polled_at"""

RUN_OUTCOMES_STREAM_SQL = RUN_OUTCOMES_SQL

_SCHEDULED_OUTCOMES = RUN_OUTCOMES_SQL.replace("job_runs", "scheduled_runs")

JOB_OUTAGES_SQL = f"""
WITH o AS (
  SELECT *, sum(succeeded::INT) OVER (PARTITION BY job_id
           ORDER BY first_polled_at, run_id) - succeeded::INT AS earlier
  FROM ({_SCHEDULED_OUTCOMES}) WHERE is_final),
g AS (
  SELECT job_id, earlier, count(*) FILTER (WHERE NOT succeeded) AS failed_runs,
         min((first_polled_at, run_id)) FILTER (WHERE NOT succeeded) AS f,
         max(last_polled_at) FILTER (WHERE succeeded) AS recovered_at
  FROM o GROUP BY ALL),
m AS (
  SELECT job_id, earlier, list_sort(list(DISTINCT state_message)) AS messages
  FROM o JOIN (SELECT run_id, state_message FROM scheduled_runs) USING (run_id)
  WHERE NOT succeeded AND state_message <> '' GROUP BY ALL)
SELECT job_id, f[2] AS first_run_id, failed_runs, f[1] AS failed_from, recovered_at,
       coalesce(messages, []) AS messages
FROM g LEFT JOIN m USING (job_id, earlier) WHERE failed_runs > 0"""

FAILURE_LOG_SIGNALS_SQL = f"""
WITH o AS (SELECT * FROM ({_SCHEDULED_OUTCOMES}) WHERE is_final),
s AS (
  SELECT DISTINCT run_id, {LINE_TEMPLATE_SQL[0]}
  FROM ({RUN_LOG_LINES_SQL.replace("job_runs", "scheduled_runs")})
  WHERE {LINE_TEMPLATE_SQL[1]})
SELECT level, logger, template, count(*) AS runs,
       count(*) FILTER (WHERE NOT succeeded) AS failed_runs,
       count(*) FILTER (WHERE NOT succeeded) / count(*)
       / nullif((SELECT avg((NOT succeeded)::INT) FROM o), 0) AS lift
FROM s JOIN o USING (run_id) GROUP BY ALL"""
