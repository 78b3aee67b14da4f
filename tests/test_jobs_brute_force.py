"""Job-file and listing queries against a plain-Python reading of the same
rows (json module, dict overwrite for last-wins), on the sf0.1 tables,
which hold malformed, empty, nameless and string-timeout files."""

import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from saldo.plans import jobs

BOM = "﻿"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def files(folder):
    return duckdb.sql(f"SELECT file_path, content FROM "
                      f"'{folder}/job_files.parquet'").fetchall()


@pytest.fixture(scope="module")
def listing(folder):
    return duckdb.sql(f"SELECT job_id, settings.name, settings.max_concurrent_runs,"
                      f" name, list_seq FROM '{folder}/job_listing.parquet'"
                      ).fetchall()


def classify(path, content, strict=True):
    if not re.fullmatch(r"jobs/[^/]+\.json", path):
        return "not_candidate", None
    body = content[1:] if strict and content.startswith(BOM) else content
    if not body.strip(" \t\r\n"):
        return "empty", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    if doc.get("name") in (None, ""):
        return "no_name", None
    return None, doc


def deployable(files):
    out = []
    for p, c in files:
        reason, doc = classify(p, c)
        if reason is None:
            out.append((p, doc))
    return out


def test_quarantine(spark, folder, files):
    want = {p: classify(p, c)[0] for p, c in files if classify(p, c)[0]}
    got = {r.file_path: r.reason
           for r in jobs.job_files_quarantine_query(spark, folder).collect()}
    assert got == want


def _timeout(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def test_tasks_and_parameters(spark, folder, files):
    tasks, params = Counter(), Counter()
    for p, d in deployable(files):
        for i, t in enumerate(d.get("tasks") or []):
            nt = t.get("notebook_task") or {}
            tasks[(p, d["name"], i, t.get("task_key"), nt.get("notebook_path"),
                   t.get("existing_cluster_id"),
                   _timeout(t.get("timeout_seconds")))] += 1
            for k, v in (nt.get("base_parameters") or {}).items():
                params[(p, i, k, v)] += 1
    got = Counter(tuple(r) for r in
                  jobs.job_definition_tasks_query(spark, folder).collect())
    assert got == tasks
    got = Counter(tuple(r) for r in
                  jobs.job_definition_parameters_query(spark, folder).collect())
    assert got == params


def test_checks(spark, folder, files):
    want = {}
    for p, d in deployable(files):
        ts = d.get("tasks") or []
        want[p] = (d["name"], len(ts) == 0,
                   any(t.get("existing_cluster_id") in (None, "") for t in ts),
                   any(not isinstance(t.get("timeout_seconds"), int)
                       or isinstance(t.get("timeout_seconds"), bool)
                       or t["timeout_seconds"] < 0 for t in ts))
    got = {r.source_file: tuple(r)[1:]
           for r in jobs.job_definition_checks_query(spark, folder).collect()}
    assert got == want


def test_duplicates_and_clusters(spark, folder, files):
    by_name = defaultdict(list)
    clusters = defaultdict(lambda: [0, set(), set()])
    for p, d in deployable(files):
        by_name[d["name"]].append(p)
        for t in d.get("tasks") or []:
            c = clusters[t.get("existing_cluster_id")]
            c[0] += 1
            c[1].add(p)
            c[2].add(d["name"])
    want = {n: (len(ps), min(ps), max(ps)) for n, ps in by_name.items()
            if len(ps) >= 2}
    got = {r.name: tuple(r)[1:] for r in
           jobs.duplicate_job_names_in_files_query(spark, folder).collect()}
    assert got == want
    want = {k: (v[0], len(v[1]), len(v[2])) for k, v in clusters.items()}
    got = {r.existing_cluster_id: tuple(r)[1:]
           for r in jobs.jobs_by_cluster_query(spark, folder).collect()}
    assert got == want


def test_deploy_and_snapshot(spark, folder, files, listing):
    index = {}
    for job_id, sname, _mcr, _name, seq in sorted(listing, key=lambda r: r[4]):
        if sname is not None:
            index[sname] = job_id
    per_name = defaultdict(list)
    for p, d in deployable(files):
        per_name[d["name"]].append(p)
    top = max(r[0] for r in listing if r[0] is not None)
    created = sorted(n for n in per_name if n not in index)
    new_ids = {n: top + 1 + i for i, n in enumerate(created)}
    want = {n: ("reset" if n in index else "create",
                index[n] if n in index else new_ids[n], len(ps), max(ps))
            for n, ps in per_name.items()}
    got = {r.name: (r.action, r.job_id, r.documents, r.source_file) for r in
           jobs.deploy_job_definitions(
               jobs._f(spark, folder), jobs._l(spark, folder)).collect()}
    assert got == want
    snap = {r.name: (r.job_id, r.action, r.source_file) for r in
            jobs.workspace_snapshot_after_deploy_query(spark, folder).collect()}
    want_snap = {n: (v, "unchanged", None) for n, v in index.items()}
    want_snap.update({n: (w[1], w[0], w[3]) for n, w in want.items()})
    assert snap == want_snap
    lower = defaultdict(set)
    for n in index:
        lower[n.lower()].add(n)
    want_mm = {n: sorted(lower[n.lower()]) for n in created if n.lower() in lower}
    got_mm = {r.name: list(r.listed_names) for r in
              jobs.case_only_name_mismatches_query(spark, folder).collect()}
    assert got_mm == want_mm


def test_strict_scan_fails_on_first_bad_file(spark, folder, files):
    bad = sorted(p for p, c in files if classify(p, c)[0] in ("empty",
                                                              "malformed"))
    if not bad:
        pytest.skip("no malformed candidate in these tables")
    with pytest.raises(ValueError, match=re.escape(bad[0])):
        jobs.scan_job_documents_strict_query(spark, folder)


def _mapping(listing):
    m = {}
    for job_id, sname, _mcr, name, seq in sorted(listing, key=lambda r: r[4]):
        n = sname if sname not in (None, "") else name
        if n in (None, "") or job_id in (None, 0):
            continue
        m[n] = job_id
    return m


def _repo_names(files):
    names = set()
    for p, c in files:
        reason, doc = classify(p, c, strict=False)
        if reason is None:
            names.add(doc["name"])
    return names


def test_preview_and_selection(spark, folder, files, listing):
    m = _mapping(listing)
    repo = {n.lower() for n in _repo_names(files)}
    a = {n: j for n, j in m.items() if n.lower() in repo}
    d = {n: j for n, j in m.items() if "ventas" in n.lower()}
    want = {n: j for n, j in d.items() if n in a} if d else a
    got = {r.name: r.job_id for r in
           jobs.job_mapping_preview_query(spark, folder).collect()}
    assert got == want
    names = [x.strip().lower() for x in " etl_ventas_diario, ,sync_jobs_repo"
             .split(",") if x.strip()]
    hit = {n: j for n, j in m.items()
           if n.lower() == "rpt_ventas_umbral" or "clientes" in n.lower()
           or re.search(r"-[0-9]{7}$", n, re.I) or n.lower() in names}
    want = hit if hit else m
    got = {r.name: r.job_id for r in
           jobs.select_jobs_by_name_query(spark, folder).collect()}
    assert got == want
    conflicts = defaultdict(set)
    for n in m:
        conflicts[n.lower()].add(n)
    want = {k: sorted(v) for k, v in conflicts.items() if len(v) >= 2}
    got = {r.name_folded: list(r.names) for r in
           jobs.listing_case_conflicts_query(spark, folder).collect()}
    assert got == want
