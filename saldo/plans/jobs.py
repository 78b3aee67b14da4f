"""Job-definition files and the workspace job listing.

``job_files`` holds the repository's ``jobs/`` folder as ``file_path,
content`` rows; ``job_listing`` holds the jobs that exist in the workspace
as returned page by page (``job_id``, ``settings.name``, an older top-level
``name``, ``list_seq``).  The deploy job resets jobs whose name exists and
creates the others; the listing job builds a name-to-id mapping and filters
it by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.dedup import latest_by_key
from saldo.operators.filters import select_by_name
from saldo.operators.joins import restrict_to_keys
from saldo.operators.sequence import sequential_index
from saldo.plans.runs import RUN_OUTCOMES_SQL, run_outcomes
from saldo.session import scratch_path
from saldo.sources.documents import (fail_on_malformed, parse_documents,
                                     strip_bom, usable_documents)
from saldo.tables import read_table


# ------------------------------------------------------------ job files

def job_files_quarantine(job_files: DataFrame) -> DataFrame:
    """Every file deploy leaves out, with the first applicable reason."""
    parsed = parse_documents(job_files, strict=True)
    return parsed.where(F.col("reason").isNotNull()).select("file_path",
                                                            "reason")


def deployable_documents(job_files: DataFrame) -> DataFrame:
    """``source_file, name, doc, doc_int`` of the files deploy deploys."""
    return usable_documents(job_files, strict=True)


def repo_job_names(job_files: DataFrame) -> DataFrame:
    """Distinct names of the lenient reader (unreadable files skipped,
    including those starting with a byte-order mark)."""
    return usable_documents(job_files, strict=False).select("name").distinct()


def _timeout_value(text: Column, integer: Column) -> Column:
    digits = F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))
    return F.coalesce(integer, digits)


def job_definition_tasks(job_files: DataFrame) -> DataFrame:
    """One row per task of each deployable document."""
    docs = deployable_documents(job_files)
    t = docs.select("source_file", "name", "doc_int",
                    F.posexplode(F.col("doc")["tasks"]).alias("pos", "task"))
    int_task = F.element_at(F.col("doc_int")["tasks"], F.col("pos") + 1)
    return t.select(
        "source_file", "name", F.col("pos").cast("int").alias("task_index"),
        F.col("task")["task_key"].alias("task_key"),
        F.col("task")["notebook_task"]["notebook_path"].alias("notebook_path"),
        F.col("task")["existing_cluster_id"].alias("existing_cluster_id"),
        _timeout_value(F.col("task")["timeout_seconds"],
                       int_task["timeout_seconds"]).alias("timeout_seconds"),
        F.col("task")["notebook_task"]["base_parameters"].alias("__params"))


def job_definition_parameters(job_files: DataFrame) -> DataFrame:
    """One row per notebook parameter of each task."""
    tasks = job_definition_tasks(job_files)
    entries = tasks.select("source_file", "task_index",
                           F.posexplode("__params").alias("pos", "param_key",
                                                          "param_value"))
    # A key repeated within one object: the last value counts.
    return entries.groupBy("source_file", "task_index", "param_key").agg(
        F.max_by("param_value", "pos").alias("param_value"))


def duplicate_job_names_in_files(job_files: DataFrame) -> DataFrame:
    """Names declared by two or more deployable files (exact comparison)."""
    return (deployable_documents(job_files).groupBy("name")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.min("source_file").alias("first_file"),
                 F.max("source_file").alias("last_file"))
            .where(F.col("files") >= 2))


def jobs_by_cluster(job_files: DataFrame) -> DataFrame:
    """Tasks, files and job names bound to each existing cluster."""
    return job_definition_tasks(job_files).groupBy("existing_cluster_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("name").alias("names"))


def job_definition_checks(job_files: DataFrame) -> DataFrame:
    """Flags for deployable documents that cannot run as written."""
    docs = deployable_documents(job_files)
    tasks = F.col("doc")["tasks"]
    int_tasks = F.col("doc_int")["tasks"]
    no_tasks = F.coalesce(F.size(tasks) == 0, F.lit(True))
    no_cluster = F.coalesce(F.exists(tasks, lambda t: F.coalesce(
        t["existing_cluster_id"] == "", F.lit(True))), F.lit(False))
    bad_timeout = F.coalesce(F.exists(int_tasks, lambda t: F.coalesce(
        t["timeout_seconds"] < 0, F.lit(True))), F.lit(False))
    return docs.select("source_file", "name", no_tasks.alias("no_tasks"),
                       no_cluster.alias("task_without_cluster"),
                       bad_timeout.alias("bad_timeout"))


def scan_job_documents_strict(job_files: DataFrame) -> DataFrame:
    """The strict reader: fails naming the first malformed candidate in path
    order; otherwise one row per named document, in path order."""
    parsed = parse_documents(job_files, strict=True)
    fail_on_malformed(parsed)
    docs = parsed.where(F.col("reason").isNull())
    return docs.select(
        F.col("file_path").alias("source_file"),
        F.col("doc")["name"].alias("name"),
        F.coalesce(F.size(F.col("doc")["tasks"]), F.lit(0)).cast("long")
        .alias("task_count"),
        F.col("doc_int")["max_concurrent_runs"].alias("max_concurrent_runs"),
    ).orderBy("source_file")


# ------------------------------------------------------------ listing

def listing_names(job_listing: DataFrame) -> DataFrame:
    """Listing rows with their effective name: ``settings.name`` unless null
    or empty, else the older top-level name."""
    eff = F.coalesce(F.when(F.col("settings.name") != "",
                            F.col("settings.name")), F.col("name"))
    return job_listing.withColumn("job_name", eff)


def _mapping_rows(job_listing: DataFrame) -> DataFrame:
    rows = listing_names(job_listing)
    return rows.where(F.col("job_name").isNotNull() & (F.col("job_name") != "")
                      & F.col("job_id").isNotNull() & (F.col("job_id") != 0))


def job_mapping_full(job_listing: DataFrame) -> DataFrame:
    """Name to job id; the row listed last wins for each exact name."""
    return (_mapping_rows(job_listing).groupBy(F.col("job_name").alias("name"))
            .agg(F.max_by("job_id", "list_seq").alias("job_id")))


def listing_duplicate_names(job_listing: DataFrame) -> DataFrame:
    """Names held by two or more job ids, with the id the mapping keeps."""
    return (_mapping_rows(job_listing).groupBy(F.col("job_name").alias("name"))
            .agg(F.count_distinct("job_id").alias("job_ids"),
                 F.max_by("job_id", "list_seq").alias("kept_job_id"))
            .where(F.col("job_ids") >= 2))


def listing_case_conflicts(job_listing: DataFrame) -> DataFrame:
    """Mapping names that differ only in letter case."""
    names = job_mapping_full(job_listing).select("name")
    return (names.groupBy(F.lower("name").alias("name_folded"))
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("spellings") >= 2))


def repo_job_status(job_files: DataFrame, job_listing: DataFrame,
                    job_runs: DataFrame) -> DataFrame:
    """Workspace jobs that the repository defines and whose names are single
    words in any script, with how each one's latest run went.

    If no name of the whole mapping is a single word, all count.  ``runs`` is 0
    and the last run's columns are null for a job that never ran.
    """
    chosen = select_by_name(job_mapping_full(job_listing), "name", regex=r"^\w+$",
                            allowed=repo_job_names(job_files), allowed_col="name")
    last = ["run_id", "last_polled_at", "last_life_cycle_state", "last_result_state",
            "succeeded"]
    runs = run_outcomes(job_runs).groupBy(F.col("job_id").alias("__job")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct(*last), F.struct("first_polled_at", "run_id")).alias("r"))
    return (chosen.join(runs, F.col("job_id") == F.col("__job"), "left").select(
        "name", "job_id", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.col("r.run_id").alias("last_run_id"), *[F.col(f"r.{c}") for c in last[1:]]))


def listed_jobs_not_in_repo(job_listing: DataFrame, job_files: DataFrame
                            ) -> DataFrame:
    """Mapping entries whose folded name names no repository job."""
    mapping = job_mapping_full(job_listing)
    repo = repo_job_names(job_files).select(
        F.lower("name").alias("__r")).distinct()
    return mapping.join(repo, F.lower("name") == F.col("__r"), "left_anti")


def restrict_listing_to_repo(job_listing: DataFrame, job_files: DataFrame
                             ) -> DataFrame:
    """Listing rows whose folded name names a repository job."""
    rows = listing_names(job_listing).where(
        F.col("job_name").isNotNull() & (F.col("job_name") != ""))
    kept = restrict_to_keys(rows, repo_job_names(job_files), "job_name", "name")
    return kept.select("job_id", F.col("job_name").alias("name"), "list_seq")


NAME_CRITERIA = {
    "exact": "RPT_VENTAS_UMBRAL",
    "contains": "clientes",
    "regex": "-[0-9]{7}$",
    "names": " etl_ventas_diario, ,sync_jobs_repo",
}


def select_jobs_by_name(job_listing: DataFrame, exact=None, contains=None,
                        regex=None, names=None) -> DataFrame:
    """Mapping entries matching any criterion; all entries if none match."""
    return select_by_name(job_mapping_full(job_listing), "name", exact=exact,
                          contains=contains, regex=regex, names=names)


def select_jobs_strict(job_listing: DataFrame) -> DataFrame:
    """Entries containing ``precios`` or starting with ``dq_`` (case
    ignored), empty when nothing matches."""
    mapping = job_mapping_full(job_listing)
    return select_by_name(mapping, "name", contains="precios", regex="^dq_",
                          on_no_match="empty")


def job_mapping_preview(job_listing: DataFrame, job_files: DataFrame,
                        contains: str = "ventas",
                        write_to: str | None = None) -> DataFrame:
    """Entries in the repository whose name contains ``contains``; when none
    contains it, every entry in the repository.  Written only when asked."""
    out = select_by_name(job_mapping_full(job_listing), "name",
                         contains=contains,
                         allowed=repo_job_names(job_files),
                         allowed_col="name")
    if write_to:
        out.write.mode("overwrite").json(write_to)
    return out


# ------------------------------------------------------------ deploy

def deploy_index(job_listing: DataFrame) -> DataFrame:
    """Each non-null ``settings.name`` with the job id of its last listing."""
    return (job_listing.where(F.col("settings.name").isNotNull())
            .groupBy(F.col("settings.name").alias("name"))
            .agg(F.max_by("job_id", "list_seq").alias("job_id")))


def deploy_job_definitions(job_files: DataFrame, job_listing: DataFrame
                           ) -> DataFrame:
    """One row per deployable name: ``reset`` with the indexed id when the
    workspace has the name, else ``create`` with a fresh id above every
    listed id.  The greatest file path of a name supplies its settings."""
    docs = deployable_documents(job_files)
    per_name = docs.groupBy("name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.max("source_file").alias("source_file"))
    index = deploy_index(job_listing).select(
        F.col("name").alias("__iname"), F.col("job_id").alias("__iid"),
        F.lit(True).alias("__listed"))
    j = per_name.join(index, F.col("name") == F.col("__iname"), "left")
    existing = j.where(F.col("__listed").isNotNull()).select(
        "name", F.lit("reset").alias("action"),
        F.col("__iid").alias("job_id"), "documents", "source_file")
    top = job_listing.agg(F.coalesce(F.max("job_id"), F.lit(0))
                          .alias("m")).scalar()
    created = sequential_index(
        j.where(F.col("__listed").isNull()).select("name", "documents",
                                                   "source_file"),
        ["name"], start=top + F.lit(1), name="job_id")
    created = created.select("name", F.lit("create").alias("action"),
                             "job_id", "documents", "source_file")
    return existing.unionByName(created)


def case_only_name_mismatches(job_files: DataFrame, job_listing: DataFrame
                              ) -> DataFrame:
    """Created names that equal an indexed name in another letter case."""
    created = deploy_job_definitions(job_files, job_listing).where(
        F.col("action") == "create").select("name")
    indexed = (job_listing.where(F.col("settings.name").isNotNull())
               .select(F.col("settings.name").alias("listed")).distinct())
    j = created.join(indexed, F.lower("name") == F.lower("listed"))
    return j.groupBy("name").agg(
        F.array_sort(F.collect_list("listed")).alias("listed_names"))


def workspace_snapshot_after_deploy(job_files: DataFrame,
                                    job_listing: DataFrame) -> DataFrame:
    """Every known name after deploy with its id and action."""
    index = deploy_index(job_listing).select(
        F.col("name").alias("__iname"), F.col("job_id").alias("__iid"))
    result = deploy_job_definitions(job_files, job_listing)
    j = index.join(result, F.col("__iname") == F.col("name"), "full_outer")
    deployed = F.col("action").isNotNull()
    return j.select(
        F.coalesce("name", "__iname").alias("name"),
        F.when(deployed, F.col("job_id")).otherwise(F.col("__iid"))
        .alias("job_id"),
        F.coalesce("action", F.lit("unchanged")).alias("action"),
        "source_file")


def _usable_id(job_id: str) -> Column:
    return F.coalesce(F.col(job_id) != 0, F.lit(False))


def listing_after_deploy(job_files: DataFrame, job_listing: DataFrame,
                         deployed: DataFrame) -> DataFrame:
    """The listing as the next deploy finds it, with the same columns.

    Deployed jobs are listed once more behind all others, in the order of
    their files, with their document's settings.  Of a job's entries under
    one name, the last stays.
    """
    top = job_listing.agg(F.coalesce(F.max("list_seq"), F.lit(0)).alias("m")).scalar()
    docs = deployable_documents(job_files).select(
        F.col("source_file").alias("__file"),
        F.col("doc_int")["max_concurrent_runs"].alias("__max"))
    known = latest_by_key(job_listing.where(_usable_id("job_id")), "job_id",
                          ["list_seq"]).select(
        F.col("job_id").alias("__id"), "created_time", "creator_user_name")
    listed = sequential_index(
        deployed.join(docs, F.col("source_file") == F.col("__file"))
        .join(known, F.col("job_id") == F.col("__id"), "left"),
        ["source_file"], start=top + F.lit(1), name="list_seq")
    listed = listed.select(
        "job_id", F.struct("name", F.col("__max").alias("max_concurrent_runs"))
        .alias("settings"), "name",
        F.coalesce("created_time", F.localtimestamp()).alias("created_time"),
        F.coalesce("creator_user_name", F.current_user()).alias("creator_user_name"),
        "list_seq")
    entries = job_listing.select(*listed.columns).union(listed).withColumn(
        "__name", F.col("settings.name"))
    return latest_by_key(entries, ["job_id", "__name", "name"], ["list_seq"]).select(
        *job_listing.columns)


def deploy_job_snapshot(job_files: DataFrame, job_listing: DataFrame,
                        deployed: DataFrame) -> DataFrame:
    """The workspace's jobs after the deploy.

    A deployed job has its document's settings whole, text included; of
    several names that reset one job, the last file's stays.  The other jobs
    keep the settings they were last listed with.
    """
    docs = deployable_documents(job_files).select(
        F.col("source_file").alias("__file"),
        F.col("doc_int")["max_concurrent_runs"].alias("max_concurrent_runs"))
    texts = job_files.select(F.col("file_path").alias("__path"),
                             strip_bom(F.col("content")).alias("settings_json"))
    own = F.when(~_usable_id("job_id"), F.col("name"))
    last = latest_by_key(deployed.withColumn("__own", own), ["job_id", "__own"],
                         ["source_file"])
    changed = (last.join(docs, F.col("source_file") == F.col("__file"))
               .join(texts, F.col("source_file") == F.col("__path"))
               .select("job_id", "action", "name", "max_concurrent_runs",
                       "settings_json"))
    others = latest_by_key(job_listing.where(_usable_id("job_id"))
                           .select("job_id", "settings", "list_seq"),
                           "job_id", ["list_seq"])
    others = others.join(deployed.select("job_id"), "job_id", "left_anti").select(
        "job_id", F.lit("unchanged").alias("action"), "settings.name",
        "settings.max_concurrent_runs", F.lit(None).cast("string").alias("settings_json"))
    return changed.union(others)


def run_deploy(job_files: DataFrame, job_listing: DataFrame, out_dir: str
               ) -> DataFrame:
    """The deploy job: write the unusable files with their reason
    (``quarantine``), the name-to-id mapping (``mapping``) and, apart from the
    listing being read, the listing for the next deploy (``jobs``).  Deploying
    the same files to that creates nothing.  Returns the mapping."""
    job_files_quarantine(job_files).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    result = deploy_job_definitions(job_files, job_listing)
    result.write.mode("overwrite").parquet(f"{out_dir}/mapping")
    mapping = job_files.sparkSession.read.parquet(f"{out_dir}/mapping")
    listing_after_deploy(job_files, job_listing, mapping).write.mode(
        "overwrite").parquet(f"{out_dir}/jobs")
    return mapping


# ------------------------------------------------------ table bindings

def _f(spark, d):
    return read_table(spark, d, "job_files")


def _l(spark, d):
    return read_table(spark, d, "job_listing")


def job_files_quarantine_query(spark: SparkSession, d: str) -> DataFrame:
    return job_files_quarantine(_f(spark, d))


def job_definition_tasks_query(spark: SparkSession, d: str) -> DataFrame:
    return job_definition_tasks(_f(spark, d)).drop("__params")


def job_definition_parameters_query(spark: SparkSession, d: str) -> DataFrame:
    return job_definition_parameters(_f(spark, d))


def duplicate_job_names_in_files_query(spark: SparkSession, d: str
                                       ) -> DataFrame:
    return duplicate_job_names_in_files(_f(spark, d))


def jobs_by_cluster_query(spark: SparkSession, d: str) -> DataFrame:
    return jobs_by_cluster(_f(spark, d))


def job_definition_checks_query(spark: SparkSession, d: str) -> DataFrame:
    return job_definition_checks(_f(spark, d))


def scan_job_documents_strict_query(spark: SparkSession, d: str) -> DataFrame:
    return scan_job_documents_strict(_f(spark, d))


def repo_job_names_query(spark: SparkSession, d: str) -> DataFrame:
    return repo_job_names(_f(spark, d))


def job_mapping_full_query(spark: SparkSession, d: str) -> DataFrame:
    mapping = job_mapping_full(_l(spark, d))
    path = scratch_path(spark, "job_mapping")
    mapping.write.mode("overwrite").json(path)
    return spark.read.schema(mapping.schema).json(path)


def listing_duplicate_names_query(spark: SparkSession, d: str) -> DataFrame:
    return listing_duplicate_names(_l(spark, d))


def listing_case_conflicts_query(spark: SparkSession, d: str) -> DataFrame:
    return listing_case_conflicts(_l(spark, d))


def listed_jobs_not_in_repo_query(spark: SparkSession, d: str) -> DataFrame:
    return listed_jobs_not_in_repo(_l(spark, d), _f(spark, d))


def repo_job_status_query(spark: SparkSession, d: str) -> DataFrame:
    return repo_job_status(_f(spark, d), _l(spark, d), read_table(spark, d, "job_runs"))


def restrict_listing_to_repo_query(spark: SparkSession, d: str) -> DataFrame:
    return restrict_listing_to_repo(_l(spark, d), _f(spark, d))


def select_jobs_by_name_query(spark: SparkSession, d: str) -> DataFrame:
    return select_jobs_by_name(_l(spark, d), **NAME_CRITERIA)


def select_jobs_strict_query(spark: SparkSession, d: str) -> DataFrame:
    return select_jobs_strict(_l(spark, d))


def job_mapping_preview_query(spark: SparkSession, d: str) -> DataFrame:
    return job_mapping_preview(_l(spark, d), _f(spark, d))


def deploy_job_definitions_query(spark: SparkSession, d: str) -> DataFrame:
    return run_deploy(_f(spark, d), _l(spark, d),
                      scratch_path(spark, "deploy"))


def deploy_job_snapshot_query(spark: SparkSession, d: str) -> DataFrame:
    """Deploy the job files and return the workspace's jobs as they are then."""
    files, listing = _f(spark, d), _l(spark, d)
    mapping = run_deploy(files, listing, scratch_path(spark, "deploy"))
    return deploy_job_snapshot(files, listing, mapping)


def case_only_name_mismatches_query(spark: SparkSession, d: str) -> DataFrame:
    return case_only_name_mismatches(_f(spark, d), _l(spark, d))


def workspace_snapshot_after_deploy_query(spark: SparkSession, d: str
                                          ) -> DataFrame:
    snap = workspace_snapshot_after_deploy(_f(spark, d), _l(spark, d))
    path = scratch_path(spark, "workspace_snapshot")
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------ SQL of the results

_MAP_ROWS = """(SELECT job_id, list_seq,
        coalesce(nullif(settings.name, ''), name) AS name FROM job_listing)"""

JOB_MAPPING_FULL_SQL = f"""
SELECT name, arg_max(job_id, list_seq) AS job_id FROM {_MAP_ROWS}
WHERE name IS NOT NULL AND name <> '' AND job_id IS NOT NULL AND job_id <> 0
GROUP BY name"""

LISTING_DUPLICATE_NAMES_SQL = f"""
SELECT name, count(DISTINCT job_id) AS job_ids,
       arg_max(job_id, list_seq) AS kept_job_id FROM {_MAP_ROWS}
WHERE name IS NOT NULL AND name <> '' AND job_id IS NOT NULL AND job_id <> 0
GROUP BY name HAVING count(DISTINCT job_id) >= 2"""

SELECT_JOBS_STRICT_SQL = f"""
SELECT name, job_id FROM ({JOB_MAPPING_FULL_SQL})
WHERE contains(lower(name), 'precios') OR regexp_matches(name, '(?i)^dq_')"""

_REPO_NAMES = """(SELECT DISTINCT json_extract_string(content, '$.name') AS name
   FROM job_files WHERE regexp_matches(file_path, '^jobs/[^/]+\\.json$')
    AND NOT starts_with(content, chr(65279)) AND json_valid(content)
    AND json_type(content) = 'OBJECT'
    AND coalesce(json_extract_string(content, '$.name'), '') <> '')"""

REPO_JOB_NAMES_SQL = f"SELECT name FROM {_REPO_NAMES}"

REPO_JOB_STATUS_SQL = f"""
WITH m AS ({JOB_MAPPING_FULL_SQL}), o AS ({RUN_OUTCOMES_SQL}),
w AS (SELECT *, regexp_full_match(name, '[\\pL\\pM\\p{{Nd}}_]+') AS word FROM m)
SELECT name, w.job_id, coalesce(runs, 0) AS runs, r.run_id AS last_run_id,
       r.last_polled_at, r.last_life_cycle_state, r.last_result_state, r.succeeded
FROM w LEFT JOIN (
  SELECT job_id, count(*) AS runs, arg_max(o, (first_polled_at, run_id)) AS r
  FROM o GROUP BY job_id) USING (job_id)
WHERE lower(name) IN (SELECT lower(name) FROM {_REPO_NAMES})
  AND (word OR NOT (SELECT bool_or(word) FROM w))"""

RESTRICT_LISTING_TO_REPO_SQL = f"""
SELECT job_id, name, list_seq FROM {_MAP_ROWS} m
WHERE name IS NOT NULL AND name <> ''
  AND lower(name) IN (SELECT lower(name) FROM {_REPO_NAMES})"""

LISTED_JOBS_NOT_IN_REPO_SQL = f"""
SELECT name, job_id FROM ({JOB_MAPPING_FULL_SQL})
WHERE lower(name) NOT IN (SELECT lower(name) FROM {_REPO_NAMES})"""

LISTING_CASE_CONFLICTS_SQL = f"""
SELECT lower(name) AS name_folded, count(*) AS spellings,
       list_sort(list(name)) AS names
FROM ({JOB_MAPPING_FULL_SQL}) GROUP BY lower(name) HAVING count(*) >= 2"""

SELECT_JOBS_BY_NAME_SQL = f"""
WITH m AS ({JOB_MAPPING_FULL_SQL}),
hit AS (SELECT * FROM m
        WHERE lower(name) = 'rpt_ventas_umbral'
           OR contains(lower(name), 'clientes')
           OR regexp_matches(name, '(?i)-[0-9]{{7}}$')
           OR lower(name) IN ('etl_ventas_diario', 'sync_jobs_repo'))
SELECT name, job_id FROM hit
UNION ALL
SELECT name, job_id FROM m WHERE NOT EXISTS (SELECT 1 FROM hit)"""

JOB_MAPPING_PREVIEW_SQL = f"""
WITH m AS ({JOB_MAPPING_FULL_SQL}),
a AS (SELECT * FROM m WHERE lower(name) IN (SELECT lower(name) FROM {_REPO_NAMES})),
d AS (SELECT * FROM m WHERE contains(lower(name), 'ventas'))
SELECT name, job_id FROM a
WHERE name IN (SELECT name FROM d) OR NOT EXISTS (SELECT 1 FROM d)"""
