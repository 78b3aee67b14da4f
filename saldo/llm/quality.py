"""Quality rules for documents, judged together with their host.

Each document is measured on its own text.  Hosts (the ``source`` column)
whose documents break rules unusually often are distrusted: there, a single
broken rule is enough to reject a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import bind, materialize, packed, unpacked, words
from saldo.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines",
            "n_repeat_words"]
WINDOW = 5


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at the given sorted positions."""
    steps = F.transform(positions, lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get(positions, j + 1), p + WINDOW) - p))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a five-word window occurring twice or more.

    Windows are compared by 64-bit hashes.  Only a text that repeats a
    window pays for sorting its windows.
    """
    def of_windows(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(keyed, lambda s: F.filter(s, lambda e, j: (
            F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False))
            | F.coalesce((j > 0) & (F.get(s, j - 1)["h"] == e["h"]),
                         F.lit(False)))))
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows),
                       F.lit(0).cast("long"))
                .otherwise(bind(starts, _covered)))

    def of_hashes(h: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return (F.when(F.size(h) < WINDOW, F.lit(0).cast("long"))
                .otherwise(bind(windows, of_windows)))

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), of_hashes)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text, in one pass without a shuffle.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words``.  A null text counts as
    empty.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    measures = bind(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))
    return (docs.drop(*MEASURES).withColumn("__m", measures)
            .select("*", "__m.*").drop("__m"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return ((F.col("n_words") < 10)
            | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def rule_failed(max_symbols: float = 0.1, min_word: float = 2.5,
                max_word: float = 12.0) -> Column:
    """Any rule broken: a base rule, many symbols for the words, unusual mean
    word length, or a repeated line for every twenty words."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (base_failed()
            | (F.col("n_symbols") > max_symbols * n)
            | ~(F.col("word_chars") / n).between(min_word, max_word)
            | (20 * F.col("n_dup_lines") > n))


def host_verdicts(measured: DataFrame, max_rate: float = 0.4) -> DataFrame:
    """``source, n_docs, n_failed, rate, distrusted`` for every host.

    A host's failure rate is shrunk towards the corpus mean with a beta
    prior whose strength is fitted to the spread of the hosts' own rates, so
    that a host with few documents isn't judged by chance.  Hosts above
    ``max_rate`` are distrusted.  Documents without a source form one host.
    """
    hosts = materialize(
        measured.groupBy("source").agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum(rule_failed().cast("long")).alias("n_failed")), "hosts")
    docs, failed, squares, n_hosts = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")),
        F.count(F.lit(1))).first()
    mean = (failed + 0.5) / (docs + 1) if docs else 0.5
    noise = mean * (1 - mean)
    spread = 0.0
    if docs and n_hosts > 1:
        between = squares - failed * failed / docs
        spread = max(0.0, (between - (n_hosts - 1) * noise) / docs)
    strength = min(max(noise / spread - 1, 1.0), 1e6) if spread else 1e6
    rate = ((F.col("n_failed") + mean * strength)
            / (F.col("n_docs") + strength))
    return hosts.withColumn("rate", rate).withColumn(
        "distrusted", F.col("rate") > max_rate)


def judge(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document goes if it fails a base rule, or if it breaks any rule and
    its host is distrusted by :func:`host_verdicts`.  Hosts are joined by
    their size: broadcast only if small.
    """
    flagged = materialize(hosts.where("distrusted").select(
        F.col("source").alias("__host")), "distrusted_hosts")
    flagged = flagged.withColumn("__distrusted", F.lit(True))
    bad_host = F.coalesce(F.col("__distrusted"), F.lit(False))
    return (measured.join(flagged, F.col("source").eqNullSafe(F.col("__host")),
                          "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed")
                        & ~(bad_host & rule_failed()))
            .drop("__host", "__distrusted"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Null texts count as empty and go; repeated rows are judged alike; extra
    columns stay, whatever their names.  Texts are measured twice, once for
    the hosts and once for the verdict: cheaper than storing them all.
    """
    hosts = host_verdicts(measure(docs.select("source", "text")))
    measured = measure(packed(docs, "text", "source")).drop("text")
    return unpacked(judge(measured, hosts).where("kept"))


def quality_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    measured = materialize(measure(docs).select("doc_id", "source", *MEASURES),
                           "measures")
    return judge(measured, host_verdicts(measured)).select(
        "doc_id", *MEASURES, "base_failed", "kept")
