"""Personal data in texts: known formats, and what stands where they stand.

Addresses, card and phone numbers are found by their formats.  The words in
front of them become patterns.  Numbers of unknown format that follow trusted
patterns are found as well (kind ``id``), and lead to further patterns in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import bind, materialize
from saldo.llm.spans import crossing, labelled, matches, written
from saldo.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the formats: they find the same and never backtrack.
_EMAIL = ("(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
          "(?:\\.[A-Za-z0-9-]++)++")
_IP = "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++"
_CARD = "[0-9](?:[\\x20-]?[0-9])++"
_PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A word with a digit; those with five digits or more may be identifiers, unless
# they are written as dates, times, amounts or measures.
_NUMBER = "(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D0-9]*+[0-9][^\\x20\\x09-\\x0D]*+"
MIN_DIGITS = 5
_PLAIN = ("^[^0-9A-Za-z]*(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}"
          "|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]{1,2}:[0-9]{2}:[0-9]{2}"
          "|[0-9]{1,3}(?:[,.'][0-9]{3})+(?:[,.][0-9]+)?|[0-9]+[,.][0-9]{1,2})"
          "(?![0-9])[^0-9]*$")
_CLUES = "array<struct<start:bigint,end:bigint,identifier:bigint,pattern:string,sort:string>>"

ROUNDS = 5
MIN_SEEDS = 3       # trust that a pattern needs, in trusted identifiers
MIN_TRUST = 0.7     # share of that trust in trust and ordinary numbers together


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks: every second one from it is doubled."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
                             (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5)
                             .cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def known_formats(text: Column) -> Column:
    """Spans of each kind: a struct of arrays named after the kinds."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string,"
                          "before:string>>")

    def found(pattern: str, sign: Column, valid=None) -> Column:
        spans = matches(text, pattern)
        spans = F.filter(spans, lambda s: valid(s["found"])) if valid else spans
        return F.when(sign, spans).otherwise(none)

    digit = text.rlike("[0-9]")
    size = lambda s: F.length(_digits(s))
    return F.struct(
        found(_EMAIL, F.contains(text, F.lit("@"))).alias("email"),
        found(_IP, digit & F.contains(text, F.lit(".")), lambda s: s.rlike(
            f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")).alias("ip"),
        found(_CARD, digit, lambda s: F.when(size(s).between(16, 19), _luhn(_digits(s)))
              .otherwise(False)).alias("card"),
        found(_PHONE, F.contains(text, F.lit("+")),
              lambda s: size(s).between(8, 15)).alias("phone"))


def _pattern(span: Column) -> Column:
    """The last two words in front of an identifier, in lower case.

    Words with a digit or an @ count as ``#``, so that one identifier after
    another makes a pattern too; the start of a text counts as the word ``^``.
    """
    before = span["before"]
    before = F.when(F.char_length(before) == span["start"],
                    F.concat(F.lit("^ "), before)).otherwise(before)
    last = F.regexp_extract(
        before, "([^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]+[^\\x20\\x09-\\x0D]+)"
        "[\\x20\\x09-\\x0D]*$", 1)
    return F.lower(F.regexp_replace(
        F.regexp_replace(last, "[\\x20\\x09-\\x0D]+", " "), "[^ ]*[0-9@][^ ]*", "#"))


def _clue(span: Column, sort: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                    F.xxhash64(span["found"]).alias("identifier"),
                    _pattern(span).alias("pattern"), sort.alias("sort"))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of known formats by kind, and ``clues``: these
    (``known``), numbers that may be identifiers (``open``) and ordinary numbers
    (``plain``), each with the words in front.  One pass, no shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = lambda s: (F.length(_digits(s["found"])) < MIN_DIGITS) | s["found"].rlike(_PLAIN)

    def both(base: Column) -> Column:
        known = F.concat(*[base[k] for k in KINDS])
        numbers = F.when(text.rlike("[0-9]"), F.filter(
            crossing(matches(text, _NUMBER), known), lambda s: ~s["crosses"]))
        return F.struct(
            *[labelled(base[k], k).alias(k) for k in KINDS],
            F.concat(F.transform(known, lambda s: _clue(s, F.lit("known"))), F.coalesce(
                F.transform(numbers, lambda s: _clue(
                    s, F.when(plain(s), "plain").otherwise("open"))),
                F.array().cast(_CLUES))).alias("clues"))
    return (docs.select("doc_id", bind(known_formats(text), both).alias("s"))
            .select("doc_id", "s.*"))


def trusted_patterns(clues: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns that precede identifiers, from ``pattern, identifier, sort``.

    Known identifiers are trusted fully.  In every round, a pattern is scored by
    its distinct identifiers: the trust in them speaks for it, ordinary numbers
    speak against it, and identifiers not yet trusted say nothing.  Patterns
    with enough trust for them pass theirs on to all identifiers that follow
    them, and these can admit further patterns in the next round.
    """
    links = clues.where("pattern <> ''").groupBy("pattern", "identifier").agg(
        F.max(F.col("sort") == "known").alias("known"),
        F.max(F.col("sort") == "plain").alias("plain"))
    links = materialize(links, "pattern_links")
    # Others can't gather enough trust in any round.
    able = links.groupBy("pattern").agg(
        F.count_if(~F.col("plain")).alias("most"), F.count_if("plain").alias("against")
    ).where(F.col("most") >= MIN_SEEDS)
    able = materialize(able.select("pattern", "against"), "able_patterns")
    links = materialize(links.where("not plain").join(able, "pattern")
                        .select("pattern", "identifier", "known", "against"), "able_links")
    trust = links.where("known").select("identifier", F.lit(1.0).alias("trust")).distinct()
    for _ in range(rounds):
        support = F.sum("trust")
        patterns = materialize(
            links.join(trust, "identifier").groupBy("pattern").agg(
                support.alias("support"),
                (support / (support + F.max("against"))).alias("score"))
            .where((F.col("support") >= MIN_SEEDS) & (F.col("score") >= MIN_TRUST)),
            "pattern_scores")
        # Known identifiers stay trusted wherever they stand.
        trust = links.join(patterns.select("pattern", "score"), "pattern", "left").groupBy(
            "identifier").agg(F.max(F.when(F.col("known"), 1.0).otherwise(F.col("score")))
                              .alias("trust")).where("trust is not null")
    return patterns.select("pattern")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each known kind, and ``id``: further spans found
    through their context.

    A null text counts as empty.  Rows with the same id share what context
    finds in any of them.
    """
    scanned = materialize(scan(docs), "personal_data")
    clues = scanned.select("doc_id", F.explode("clues").alias("c")).select("doc_id", "c.*")
    more = (clues.where("sort = 'open'").join(trusted_patterns(clues), "pattern", "left_semi")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                F.lit("id").alias("kind"), "start", "end"))).alias("id"))
            .withColumnRenamed("doc_id", "same"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (scanned.join(more, F.col("doc_id").eqNullSafe(F.col("same")), "left")
            .select("doc_id", *KINDS, F.coalesce("id", none).alias("id")))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.concat(*KINDS)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.concat(base, "id")).alias("spans"))
