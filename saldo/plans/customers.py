"""Customer-record upkeep: latest versions, history, snapshots, duplicates.

The customer export is repeated over time: an id may occur several times
with a later ``actualizado`` and changed name or age, and whole rows may be
exact copies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.text import normalize_name
from saldo.operators.dedup import latest_by_key
from saldo.operators.graph import connected_components
from saldo.operators.merge import upsert_by_key
from saldo.session import scratch_path
from saldo.tables import read_table

SNAPSHOT_CUTOFF = _dt.datetime(2026, 4, 1)
_ORDER = ["actualizado", "nombre", "edad"]


def usable_ids(clientes: DataFrame) -> DataFrame:
    """Rows whose id is neither null nor 0."""
    return clientes.where(F.col("id").isNotNull() & (F.col("id") != 0))


def customer_latest_record(clientes: DataFrame) -> DataFrame:
    """One row per usable id: its latest export (ties: greatest nombre,
    then edad, nulls lowest) and ``versions``, its distinct rows.

    One group-by: the distinct-row count and the arg-max are both
    aggregates, partially computed before the shuffle.
    """
    rec = F.struct("nombre", "edad", "actualizado")
    agg = usable_ids(clientes).groupBy("id").agg(
        F.max_by(rec, F.struct(*_ORDER)).alias("r"),
        F.count_distinct(rec).alias("versions"))
    return agg.select("id", "r.nombre", "r.edad", "r.actualizado", "versions")


def customer_history(clientes: DataFrame) -> DataFrame:
    """Each distinct record version with the period it was current.

    ``valid_to`` is the next greater export time of the same id; versions
    sharing a time share it.  The window runs over the distinct export
    times of one id, a small group.
    """
    rows = usable_ids(clientes).select("id", "nombre", "edad",
                                       "actualizado").distinct()
    times = rows.select("id", "actualizado").distinct()
    nxt = times.withColumn("valid_to", F.lead("actualizado").over(
        Window.partitionBy("id").orderBy("actualizado")))
    return (rows.join(nxt, ["id", "actualizado"])
            .select("id", "nombre", "edad",
                    F.col("actualizado").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def customer_snapshot_upsert(clientes: DataFrame,
                             cutoff: _dt.datetime = SNAPSHOT_CUTOFF
                             ) -> DataFrame:
    """Merge the records exported at or after ``cutoff`` into the snapshot
    of records exported before it, by id, labelling each action."""
    keyed = clientes.where(F.col("id").isNotNull())
    cut = F.lit(cutoff).cast("timestamp_ntz")
    cols = ["nombre", "edad", "actualizado"]
    target = latest_by_key(keyed.where(F.col("actualizado") < cut)
                           .select("id", *cols), "id", _ORDER)
    source = latest_by_key(keyed.where(F.col("actualizado") >= cut)
                           .select("id", *cols), "id", _ORDER)
    return upsert_by_key(target, source, "id", cols)


def name_keys(clientes: DataFrame) -> DataFrame:
    """``id, key``: the normalised names of every usable id, each once.

    Each distinct spelling is normalised once; empty names are left out.
    """
    names = usable_ids(clientes).select("id", "nombre").distinct()
    words = (names.select("nombre").distinct()
             .withColumn("key", normalize_name("nombre"))
             .where(F.col("key").isNotNull() & (F.col("key") != "")))
    return names.join(words, "nombre").select("id", "key").distinct()


def customer_name_near_matches(clientes: DataFrame) -> DataFrame:
    """Pairs of name keys one inserted, deleted or replaced character apart.

    Each name is keyed by what is left when one character is taken out.  Two
    names that differ by a replaced character leave the same at the same place;
    one with an inserted character leaves the other name whole.  So an equi-join
    of hashed keys finds all pairs, and the edit distance confirms them.  Swapped
    characters are two changes.  ``ids_a`` and ``ids_b`` count the ids that have
    carried each name.
    """
    path = scratch_path(clientes.sparkSession, "name_keys")
    (name_keys(clientes).groupBy("key").agg(F.count(F.lit(1)).alias("ids"))
     .withColumn("name", F.xxhash64("key")).write.parquet(path))
    names = clientes.sparkSession.read.parquet(path)
    left_out = F.transform(
        F.sequence(F.lit(1), F.char_length("key")), lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.concat(
                F.left("key", i - 1), F.substr("key", i + 1))).alias("rest")))
    cut = names.select("name", F.explode(left_out).alias("c")).select("name", "c.*")
    replaced = cut.alias("a").join(cut.alias("b"), ["place", "rest"]).where(
        "a.name < b.name").select(F.col("a.name").alias("n1"), F.col("b.name").alias("n2"))
    inserted = cut.join(names.select(F.col("name").alias("n2")),
                        F.col("rest") == F.col("n2")).select(F.col("name").alias("n1"), "n2")
    one, two = (names.select(F.col("name").alias(n), F.col("key").alias(f"k{n}"),
                             F.col("ids").alias(f"i{n}")) for n in ("n1", "n2"))
    pairs = (replaced.union(inserted).distinct().join(one, "n1").join(two, "n2")
             .where(F.levenshtein("kn1", "kn2", 1) == 1))
    first = F.col("kn1") < F.col("kn2")
    return pairs.select(
        F.least("kn1", "kn2").alias("name_a"), F.greatest("kn1", "kn2").alias("name_b"),
        F.when(first, F.col("in1")).otherwise(F.col("in2")).alias("ids_a"),
        F.when(first, F.col("in2")).otherwise(F.col("in1")).alias("ids_b"))


def customer_duplicate_groups(clientes: DataFrame) -> DataFrame:
    """Ids linked through a shared normalised name, grouped transitively.

    The id-name links form a bipartite graph whose connected components
    are found by iterative min-label propagation (no pairs of ids are ever
    enumerated).  Output: ``id, group_id`` (least id), ``group_size`` for
    groups of two or more ids.
    """
    edges = name_keys(clientes).select(F.col("id").alias("node"),
                                       F.col("key").alias("link"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .where(F.col("group_size") >= 2)
            .select(F.col("node").alias("id"),
                    F.col("component").alias("group_id"), "group_size"))


# ------------------------------------------------------ table bindings

def _c(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clientes")


def customer_latest_record_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_latest_record(_c(spark, data_dir))


def customer_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_history(_c(spark, data_dir))


def customer_snapshot_upsert_query(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:

    snap = customer_snapshot_upsert(_c(spark, data_dir))
    path = scratch_path(spark, "customer_snapshot")
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_duplicate_groups_query(spark: SparkSession, data_dir: str
                                    ) -> DataFrame:
    return customer_duplicate_groups(_c(spark, data_dir))


def customer_name_near_matches_query(spark: SparkSession, data_dir: str
                                     ) -> DataFrame:
    return customer_name_near_matches(_c(spark, data_dir))


# ------------------------------------------------------ SQL of the results

_DISTINCT_ROWS = """(SELECT DISTINCT id, nombre, edad, actualizado FROM clientes
   WHERE id IS NOT NULL AND id <> 0)"""

CUSTOMER_LATEST_RECORD_SQL = f"""
SELECT id, nombre, edad, actualizado, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY actualizado DESC,
           nombre DESC NULLS LAST, edad DESC NULLS LAST) AS rn
  FROM {_DISTINCT_ROWS}) WHERE rn = 1"""

CUSTOMER_HISTORY_SQL = f"""
WITH d AS {_DISTINCT_ROWS},
h AS (SELECT d.id, d.nombre, d.edad, d.actualizado AS valid_from,
        (SELECT min(e.actualizado) FROM d e
         WHERE e.id = d.id AND e.actualizado > d.actualizado) AS valid_to
      FROM d)
SELECT *, valid_to IS NULL AS is_current FROM h"""

_SIDE = """(SELECT id, nombre, edad, actualizado FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY actualizado DESC,
           nombre DESC NULLS LAST, edad DESC NULLS LAST) AS rn
    FROM clientes WHERE id IS NOT NULL AND {cond}) WHERE rn = 1)"""

CUSTOMER_SNAPSHOT_UPSERT_SQL = f"""
WITH t AS {_SIDE.format(cond="actualizado < TIMESTAMP '2026-04-01'")},
     s AS {_SIDE.format(cond="actualizado >= TIMESTAMP '2026-04-01'")}
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.nombre ELSE t.nombre END AS nombre,
       CASE WHEN s.id IS NOT NULL THEN s.edad ELSE t.edad END AS edad,
       CASE WHEN s.id IS NOT NULL THEN s.actualizado ELSE t.actualizado END
         AS actualizado,
       CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN 'reset'
            WHEN s.id IS NOT NULL THEN 'create' ELSE 'unchanged' END AS action
FROM t FULL OUTER JOIN s ON t.id = s.id"""
