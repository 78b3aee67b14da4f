"""Learned scores: customer segments, run failure chance, log anomalies.

Feature tables are built with DataFrame aggregations (one row per customer,
run or cluster-hour); models are Spark ML estimators trained on the
cluster, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.amounts import valid_amount
from saldo.functions.logs import has_message, log_level, message_template
from saldo.operators.intervals import interval_join
from saldo.operators.running import running
from saldo.plans.customers import customer_latest_record
from saldo.plans.logs import first_deliveries
from saldo.plans.runs import run_clusters, run_outcomes
from saldo.plans.sales import customer_revenue
from saldo.session import materialize, scratch_path
from saldo.tables import read_table

SEGMENTS = 3
EARLY_LOG_S = 600
ANOMALY_Z = 3.0


# ------------------------------------------------------ customer segments

def customer_features(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Per customer id: spend, purchases, distinct products, average ticket
    and latest age (unknown if impossible or without a customer record)."""
    per_id = (ventas.where(F.col("cliente_id").isNotNull())
              .groupBy(F.col("cliente_id").alias("id")).agg(
                  F.coalesce(F.sum(valid_amount("monto")), F.lit(0.0))
                  .alias("spend"),
                  F.count(F.lit(1)).alias("purchases"),
                  F.count_distinct(F.lower(F.trim("producto")))
                  .alias("products")))
    latest = customer_latest_record(clientes).select("id", "edad")
    j = per_id.join(latest, "id", "left")
    age = F.when((F.col("edad") >= 0) & (F.col("edad") <= 119),
                 F.col("edad").cast("double"))
    return j.select("id", "spend", "purchases", "products", "edad",
                    age.alias("age"),
                    (F.col("spend") / F.col("purchases")).alias("ticket"))


# What counts when customers are compared: how much they spend, above all.
SEGMENT_WEIGHTS = {"spend": 1.0, "purchases": 0.3, "mix": 0.1, "age": 0.1}


def _segmented(features: DataFrame, learn: Column, k: int, seed: int) -> DataFrame:
    """Add ``segment`` to every customer, learned from those that ``learn`` picks.

    Amounts and counts are compared by their logarithms, less their median, over
    their usual range.  The outermost twentieth on either side counts as the
    bound, so that no few extremes form a segment.
    """
    names = [f"f_{name}" for name in SEGMENT_WEIGHTS]
    x = features.select(
        *features.columns, learn.alias("__learn"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("f_spend"),
        F.log1p("purchases").alias("f_purchases"),
        (F.col("products") / F.col("purchases")).alias("f_mix"),
        F.col("age").alias("f_age"))
    bounds = x.where("__learn").agg(*[
        F.percentile_approx(c, [0.05, 0.5, 0.95], 10_000).alias(c) for c in names]).first()
    scaled = []
    for c, weight in zip(names, SEGMENT_WEIGHTS.values()):
        low, middle, high = bounds[c] or (0.0, 0.0, 0.0)
        value = F.least(F.greatest(F.coalesce(F.col(c), F.lit(middle)), F.lit(low)),
                        F.lit(high))
        scaled.append(((value - middle) * (weight / ((high - low) or 1.0))).alias(c))
    points = VectorAssembler(inputCols=names, outputCol="features").transform(
        x.select(*features.columns, "__learn", *scaled))
    model = KMeans(k=k, seed=seed, initSteps=5, featuresCol="features",
                   predictionCol="__c").fit(points.where("__learn"))
    found = model.transform(points)
    by_spend = Window.orderBy("__median", "__c")   # one row per segment
    numbers = found.groupBy("__c").agg(F.median("spend").alias("__median")).select(
        "__c", F.row_number().over(by_spend).alias("segment"))
    return found.join(F.broadcast(numbers), "__c").select(*features.columns, "segment")


def customer_spend_segments(ventas: DataFrame, clientes: DataFrame,
                            k: int = SEGMENTS, seed: int = 11) -> DataFrame:
    """Segments of customers who are alike in spend, purchases, product mix and
    age, numbered from 1 by rising median spend.  Every customer id with a sale
    has one; unknown ages count as the median."""
    features = materialize(customer_features(ventas, clientes), "customer_features")
    return _segmented(features, F.lit(True), k, seed).select(
        "id", "spend", "purchases", "products", "edad", "segment")


def customer_spend_segments_stability(ventas: DataFrame, clientes: DataFrame,
                                      k: int = SEGMENTS, seed: int = 11) -> DataFrame:
    """Each customer's segment beside the one it gets when the segments are
    learned anew from a random half of the customers.

    Returns ``cliente_id, sales, total_monto`` (null without a numeric amount),
    ``segment, refit_segment``.
    """
    features = materialize(customer_features(ventas, clientes), "customer_features")
    half = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(2)) == 0
    first, again = (_segmented(features, learn, k, seed).select(
        F.col("id").alias("cliente_id"), F.col("segment").alias(name))
        for learn, name in ((F.lit(True), "segment"), (half, "refit_segment")))
    totals = customer_revenue(ventas.where(F.col("cliente_id").isNotNull()))
    return (totals.join(first, "cliente_id").join(again, "cliente_id")
            .select("cliente_id", "sales", "total_monto", "segment", "refit_segment"))


# ------------------------------------------------------ run failure model

def job_history(finished: DataFrame) -> DataFrame:
    """``run_id, prior_runs, prior_failed, last_failed, last_cluster``: how many
    runs of the same job had ended before each run began, how many of them had
    failed, and whether the last of them had and on which cluster (null if none)."""
    failed = (~F.col("succeeded")).cast("int")
    last = F.struct(F.col("last_polled_at").alias("at"), failed.alias("failed"), "cluster_id")
    starts = finished.select(
        "job_id", F.col("first_polled_at").alias("at"), F.lit(0).alias("prior_runs"),
        F.lit(0).alias("prior_failed"), "run_id",
        F.when(F.lit(False), last).alias("last"))
    ends = finished.select(
        "job_id", F.col("last_polled_at").alias("at"), F.lit(1).alias("prior_runs"),
        failed.alias("prior_failed"), F.lit(None).cast("long").alias("run_id"),
        last.alias("last"))
    # At the same moment, starts (null id last) come before ends.
    events = starts.union(ends).withColumn("is_end", F.col("run_id").isNull())
    order = ["at", "is_end"]
    totals = running(events, "job_id", order, ["prior_runs", "prior_failed"])
    return running(totals, "job_id", order, ["last"], "max").where(
        ~F.col("is_end")).select("run_id", "prior_runs", "prior_failed",
                                 F.col("last.failed").alias("last_failed"),
                                 F.col("last.cluster_id").alias("last_cluster"))


def run_features(job_runs: DataFrame, job_listing: DataFrame,
                 lines: DataFrame, early_s: int = EARLY_LOG_S) -> DataFrame:
    """One row per finished run: label (did not succeed) and features from
    its job definition, the job's runs that ended before it began and the
    first minutes of its cluster's log.  Its cluster is that of the job's last
    run: its own polls would tell more than was known when it began."""
    o = run_outcomes(job_runs).join(run_clusters(job_runs), "run_id")
    fin = o.where(F.col("is_final"))
    jobs = (job_listing.where(F.col("job_id").isNotNull())
            .groupBy("job_id").agg(
                F.max("settings.max_concurrent_runs").alias("max_runs")))
    failed = (~F.col("succeeded")).cast("double")
    # A short history says little: its rate leans towards a half.
    hist = fin.join(job_history(fin), "run_id").withColumn(
        "prior_fail", (F.col("prior_failed") + 0.5) / (F.col("prior_runs") + 1))
    early = hist.where(F.col("last_cluster").isNotNull()).select(
        "run_id", F.col("last_cluster").alias("cluster_id"), F.col("first_polled_at").alias("start"),
        F.timestamp_add("SECOND", F.lit(early_s), F.col("first_polled_at"))
        .alias("end"))
    lv = lines.select("cluster_id", "logged_at",
                      log_level("line").alias("level"))
    hits = interval_join(early, lv, "cluster_id", "logged_at").groupBy(
        "run_id").agg(F.count(F.lit(1)).alias("early_lines"),
                      F.count(F.when(F.col("level") == "ERROR", 1))
                      .alias("early_errors"),
                      F.count(F.when(F.col("level") == "WARN", 1))
                      .alias("early_warns"))
    return (hist.join(jobs, "job_id", "left").join(hits, "run_id", "left")
            .select("run_id", "job_id", "first_polled_at",
                    failed.alias("label"),
                    F.coalesce(F.col("max_runs"), F.lit(0)).cast("double")
                    .alias("max_runs"),
                    "prior_fail", F.coalesce("last_failed", "prior_fail")
                    .cast("double").alias("last_failed"),
                    F.col("prior_runs").cast("double")
                    .alias("prior_runs"),
                    F.hour("first_polled_at").cast("double").alias("hour"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                      for c in ("early_lines", "early_errors", "early_warns")]))


FEATURES = ["max_runs", "prior_fail", "last_failed", "prior_runs", "hour",
            "early_lines", "early_errors", "early_warns"]


def fit_failure_model(features: DataFrame):
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           regParam=0.01, maxIter=50)]).fit(features)


def run_failure_holdout(job_runs: DataFrame, job_listing: DataFrame,
                        lines: DataFrame) -> DataFrame:
    """How the failure model does on runs that it hasn't seen.

    The last fifth of each job's finished runs is held out, the model fitted
    on the others.  Per held-out run: whether it ``failed``, the failed share
    of its job's other runs (``job_rate``) and the predicted ``p_fail``.
    """
    features = run_features(job_runs, job_listing, lines)
    nth = running(features.withColumn("nth", F.lit(1)), "job_id",
                  ["first_polled_at", "run_id"], ["nth"])
    runs = features.groupBy("job_id").agg(F.count(F.lit(1)).alias("runs"))
    held = F.col("nth") > F.col("runs") - F.floor(F.col("runs") / 5)
    path = scratch_path(job_runs.sparkSession, "run_features")
    nth.join(runs, "job_id").withColumn("held_out", held).write.parquet(path)
    split = job_runs.sparkSession.read.parquet(path)
    seen = split.where(~F.col("held_out"))
    rates = seen.groupBy("job_id").agg(F.avg("label").alias("job_rate"))
    scored = fit_failure_model(seen).transform(split.where("held_out"))
    return scored.join(rates, "job_id").select(
        "run_id", "job_id", (F.col("label") == 1).alias("failed"), "job_rate",
        vector_to_array("probability")[1].alias("p_fail"))


def run_failure_model(job_runs: DataFrame, job_listing: DataFrame,
                      lines: DataFrame) -> DataFrame:
    """Per job: finished runs, observed failure share and the model's
    chance that the job's next run fails (scored on its latest run's
    features with the history updated to include it)."""
    # Read back in few parts: each sends its results to the driver in every step.
    f = materialize(run_features(job_runs, job_listing, lines), "run_features")
    model = fit_failure_model(f)
    latest = f.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.avg("label").alias("failure_share"),
        F.max_by(F.struct(*FEATURES, "label"), "first_polled_at").alias("x"))
    nxt = latest.select("job_id", "finished_runs", "failure_share",
                        *[F.col("x")[c].alias(c) for c in [*FEATURES, "label"]])
    nxt = nxt.withColumn("prior_fail", F.col("failure_share")) \
        .withColumn("prior_runs", F.col("finished_runs").cast("double")) \
        .withColumn("last_failed", F.col("label"))
    scored = model.transform(nxt)
    out = scored.select(
        "job_id", "finished_runs", "failure_share",
        vector_to_array("probability")[1].alias("failure_chance"))
    return out


# ------------------------------------------------------ log anomalies

def log_anomaly_scores(lines: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Per cluster and hour from its first to its last hour with lines: volume,
    errors and templates, scored against the cluster's other hours.

    The score is the largest distance from the other hours' mean in units of
    their spread, over volume, error share and templates; a silent hour has
    volume only.  Spreads count at least as much as chance would make them,
    so that one line more than always isn't an anomaly.
    """
    hourly = lines.groupBy(
        "cluster_id",
        F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"),
          F.count(F.when(log_level("line") == "ERROR", 1)).alias("errors"),
          F.count_distinct(F.when(has_message("line"),
                                  message_template("line"))).alias("templates"))
    hours = hourly.groupBy("cluster_id").agg(F.explode(F.sequence(
        F.min("hour"), F.max("hour"), F.expr("interval 1 hour"))).alias("hour"))
    x = hours.join(hourly, ["cluster_id", "hour"], "left").fillna(
        0, ["lines", "errors", "templates"])
    spoken = F.col("lines") > 0
    metrics = {"volume": F.col("lines").cast("double"),
               "share": F.when(spoken, F.col("errors") / F.col("lines")),
               "mix": F.when(spoken, F.col("templates").cast("double"))}
    x = x.withColumns(metrics)
    totals = x.groupBy("cluster_id").agg(*[
        f(F.col(m)).alias(f"{m}_{name}") for m in metrics for name, f in (
            ("n", F.count), ("sum", F.sum), ("squares", lambda c: F.sum(c * c)))])

    def distance(m: str):
        others = F.col(f"{m}_n") - 1
        mean = (F.col(f"{m}_sum") - F.col(m)) / others
        variance = (F.col(f"{m}_squares") - F.col(m) * F.col(m)) / others - mean * mean
        chance = F.lit(0.25) / F.col("lines") if m == "share" else F.greatest(
            mean, F.lit(1.0))
        return F.when((others > 0) & F.col(m).isNotNull(), F.abs(F.col(m) - mean)
                      / F.sqrt(F.greatest(variance, chance))).otherwise(F.lit(0.0))

    scored = x.join(totals, "cluster_id").withColumn(
        "score", F.greatest(*[distance(m) for m in metrics]))
    return scored.select("cluster_id", "hour", "lines", "errors", "templates",
                         "score", (F.col("score") >= z).alias("is_anomaly"))


# ------------------------------------------------------ table bindings

def customer_spend_segments_query(spark: SparkSession, d: str) -> DataFrame:
    return customer_spend_segments(read_table(spark, d, "ventas"),
                                   read_table(spark, d, "clientes"))


def customer_spend_segments_stability_query(spark: SparkSession, data_dir: str
                                            ) -> DataFrame:
    return customer_spend_segments_stability(
        read_table(spark, data_dir, "ventas"), read_table(spark, data_dir, "clientes"))


def run_failure_model_query(spark: SparkSession, d: str) -> DataFrame:

    return run_failure_model(read_table(spark, d, "job_runs"),
                             read_table(spark, d, "job_listing"),
                             first_deliveries(read_table(spark, d, "driver_logs")))


def run_failure_holdout_query(spark: SparkSession, d: str) -> DataFrame:
    """Predicted chances of failure of each job's latest scheduled runs."""
    return run_failure_holdout(read_table(spark, d, "scheduled_runs"),
                               read_table(spark, d, "job_listing"),
                               first_deliveries(read_table(spark, d, "driver_logs")))


def log_anomaly_scores_query(spark: SparkSession, d: str) -> DataFrame:

    return log_anomaly_scores(first_deliveries(read_table(spark, d, "driver_logs")))
