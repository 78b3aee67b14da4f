"""JSON documents, one per file: job definitions kept in a repository.

The same rules apply whether the documents come from a folder of files
(:func:`scan_json_documents`) or from a table of ``path, content`` rows
(:func:`parse_documents`):

* a candidate is a top-level ``*.json`` file (lower-case extension);
* its content, after one optional leading byte-order mark (strict mode
  only), must be exactly one JSON object: not empty, not truncated, not two
  documents in a row, not an array or scalar;
* a document counts when its ``name`` member is a non-empty string.

Parsing is done by Spark's JSON functions on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources.files import list_files, open_folder

FILES_PER_TASK = 100

BOM = "﻿"

# Path rule for candidate files relative to a repository root.
CANDIDATE_PATH = r"^jobs/[^/]+\.json$"

# Schema of a job document.  Scalars are read as text so that the raw value
# survives; integer views are parsed separately where the type matters.
JOB_DOC_SCHEMA = (
    "struct<name:string, max_concurrent_runs:string, "
    "tasks:array<struct<task_key:string, "
    "notebook_task:struct<notebook_path:string, "
    "base_parameters:map<string,string>>, "
    "existing_cluster_id:string, timeout_seconds:string>>>")
JOB_DOC_INT_SCHEMA = (
    "struct<max_concurrent_runs:bigint, "
    "tasks:array<struct<timeout_seconds:bigint>>>")


def strip_bom(c: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(F.startswith(c, F.lit(BOM)), F.substr(c, F.lit(2))).otherwise(c)


def _one_json_value(body: Column) -> Column:
    """True when ``body`` is one JSON value with nothing after it.

    The parser ignores what follows a complete value, so the text is read as
    the only element of an array and as a member of an object: no trailing
    text can complete both.
    """
    strict = {"allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>",
                        strict)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")),
                         "struct<v:string>", strict)
    return F.coalesce((F.size(items) == 1) & member["v"].isNotNull(), F.lit(False))


def _starts(body: Column, sign: str) -> Column:
    return F.startswith(F.ltrim(body, F.lit(" \t\r\n")), F.lit(sign))


def one_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object."""
    return F.coalesce(_starts(body, "{") & _one_json_value(body), F.lit(False))


def _text_member(body: Column, member: str) -> Column:
    """A member of a JSON object if it is a string, else null."""
    def read(kind: str) -> Column:
        return F.from_json(body, f"struct<`{member}`:{kind}>",
                           {"allowNonNumericNumbers": "false"})[member]
    other = [read(kind).isNotNull() for kind in
             ("double", "boolean", "array<string>", "map<string,string>")]
    return F.when(~(other[0] | other[1] | other[2] | other[3]), read("string"))


def parse_documents(df: DataFrame, path_col: str = "file_path",
                    content_col: str = "content", strict: bool = True,
                    path_rule: str = CANDIDATE_PATH,
                    schema: str = JOB_DOC_SCHEMA) -> DataFrame:
    """Classify and parse a table of ``path, content`` rows.

    Adds ``candidate`` (path rule), ``reason`` (``not_candidate``,
    ``empty``, ``malformed``, ``no_name`` or null when the document is
    usable), ``doc`` (the parsed struct) and ``doc_int`` (integer views).
    ``strict`` accepts one leading byte-order mark; the lenient reading
    treats it as unreadable.
    """
    content = F.col(content_col)
    body = strip_bom(content) if strict else content
    is_candidate = F.coalesce(F.col(path_col).rlike(path_rule), F.lit(False))
    is_empty = F.coalesce(F.trim(body, F.lit(" \t\r\n")) == "", F.lit(True))
    valid = one_json_object(body)
    doc = F.from_json(body, schema)
    name = _text_member(body, "name")
    reason = (F.when(~is_candidate, "not_candidate")
              .when(is_empty, "empty")
              .when(~valid, "malformed")
              .when(name.isNull() | (name == ""), "no_name"))
    return df.select(
        "*",
        is_candidate.alias("candidate"),
        reason.alias("reason"),
        F.when(valid, doc).alias("doc"),
        F.when(valid, F.from_json(body, JOB_DOC_INT_SCHEMA)).alias("doc_int"),
    )


def usable_documents(df: DataFrame, path_col: str = "file_path",
                     content_col: str = "content",
                     strict: bool = True) -> DataFrame:
    """Rows whose document deploys: ``source_file, name, doc, doc_int``."""
    parsed = parse_documents(df, path_col, content_col, strict)
    return parsed.where(F.col("reason").isNull()).select(
        F.col(path_col).alias("source_file"),
        F.col("doc")["name"].alias("name"), "doc", "doc_int")


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Top-level ``*.json`` files of a folder as ``file_path, content``.

    ``file_path`` is relative to the folder, as ``jobs/<name>`` for a
    repository's ``jobs`` folder.  The names are listed once; tasks read the
    files, also those whose names start with ``_``.  Names starting with ``.``
    are hidden; a missing folder is an empty table.
    """
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    names = [(f.base_name,) for f in list_files(path)
             if f.base_name.endswith(".json") and not f.base_name.startswith(".")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root.rstrip('/')}/{name}") as file:
                    text = file.read().decode("utf-8", "replace")
                yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([text])],
                                      names=["file_path", "content"])
    listed = spark.createDataFrame(names, "name string")
    return listed.repartition(max(1, min(len(names) // FILES_PER_TASK, 10_000))).mapInArrow(
        read, "file_path string, content string")


def scan_json_documents(spark: SparkSession, path: str, key: str = "name",
                        strict: bool = True) -> DataFrame:
    """One row per usable document of a folder, ordered by file path.

    ``strict`` fails on the first malformed candidate (in path order) and
    accepts a byte-order mark; otherwise unreadable files are skipped.
    Returns ``source_file, <key>, doc``.
    """
    files = read_document_files(spark, path)
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    rule = "^" + re.escape(folder) + r"/[^/]+\.json$"
    parsed = parse_documents(files, strict=strict, path_rule=rule)
    if strict:
        fail_on_malformed(parsed)
    return (parsed.where(F.col("reason").isNull())
            .select(F.col("file_path").alias("source_file"),
                    F.col("doc")["name"].alias(key), "doc")
            .orderBy("source_file"))


def fail_on_malformed(parsed: DataFrame, path_col: str = "file_path") -> None:
    """Raise naming the first candidate (in path order) that is not exactly
    one JSON object.  One small aggregate; nothing else reaches the driver.
    """
    bad = (parsed.where(F.col("candidate")
                        & F.col("reason").isin("empty", "malformed"))
           .agg(F.min(path_col).alias("first_bad")).first())
    if bad is not None and bad["first_bad"] is not None:
        raise ValueError(
            f"malformed job file: {bad['first_bad']} is not one JSON object")
