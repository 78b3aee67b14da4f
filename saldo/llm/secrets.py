"""Secrets in texts: known formats, and strings that look random.

Passwords in assignments, access keys and hex keys are found by their
formats.  Two Markov models of neighbouring characters are then trained: one on
the secrets so found and on digests, one on identifiers made up of the corpus's own
words.  Other strings of ten characters or more that the first explains much better
than the second are secrets too (kind ``random``).
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import bind, materialize
from saldo.llm.spans import SPAN, crossing, labelled, matches, written
from saldo.tables import read_table

KINDS = ("assign", "access", "hex")

_ASSIGN = ("(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
           "[A-Za-z0-9+/_.=-]+")
_VALUE = "^(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?(.+)$"
_ACCESS = "AKIA[A-Z0-9]++"
_HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
# Strings of the characters that keys are written in.
_LONG = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{10,}+"
# Words in lower case but for the first letter.
_WORD = ("(?<![^\\x20\\x09-\\x0D(\"'])[A-Za-z][a-z]++"
         "(?![^\\x20\\x09-\\x0D.,;:!?)\"'])")

FIRST, SYMBOLS = 33, 94   # printable characters
LEAN = 5                  # observations that a character's own frequency counts for
MIN_RATIO = 1.5           # log-likelihood ratio per pair of characters


def known_formats(text: Column) -> Column:
    """Spans of each kind: a struct of arrays named after the kinds."""
    none = F.array().cast(SPAN)
    sign = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    assign = F.filter(matches(text, _ASSIGN), lambda s: F.length(
        F.regexp_extract(s["found"], _VALUE, 1)) >= 6)
    access = F.filter(matches(text, _ACCESS), lambda s: F.length(s["found"]) >= 20)
    return F.struct(
        F.when(sign, assign).otherwise(none).alias("assign"),
        F.when(F.contains(text, F.lit("AKIA")), access).otherwise(none).alias("access"),
        matches(text, _HEX).alias("hex"))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of known formats, the secret ``values`` in them, and
    ``strings``: other strings that might be keys.  One pass, no shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def both(base: Column) -> Column:
        known = F.concat(*[base[k] for k in KINDS])
        strings = F.filter(crossing(matches(text, _LONG), known), lambda s: ~s["crosses"])
        values = F.transform(known, lambda s: F.regexp_replace(s["found"], _VALUE, "$1"))
        return F.struct(
            *[labelled(base[k], k).alias(k) for k in KINDS], values.alias("values"),
            F.transform(strings, lambda s: F.struct(
                *[s[c].alias(c) for c in ("start", "end", "found")])).alias("strings"))
    return (docs.select("doc_id", bind(known_formats(text), both).alias("s"))
            .select("doc_id", "s.*"))


def samples(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Strings ``found`` to learn from, labelled ``secret``, with their weight ``n``.

    All distinct words of the texts are first reduced to counts of neighbouring
    letters, inside words and from a word's end to its start.  These give pieces of
    ordinary identifiers of every usual form, with numbers taken from checksums, and
    their digests give random strings.  Known ``values`` are secrets as well; those
    without a digit are more often words.
    """
    word = (docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        "text", F.lit(_WORD), F.lit(0)))).alias("w")).select(F.lower("w").alias("w"))
        .distinct())
    letters = word.select(F.posexplode(F.concat(
        F.array(F.concat(F.right("w", F.lit(1)), F.left("w", F.lit(1)))),
        F.transform(F.sequence(F.lit(1), F.length("w") - 1),
                    lambda i: F.substring("w", i, F.lit(2))))).alias("at", "f")
        ).groupBy((F.col("at") == 0).alias("ends"), "f").agg(F.count(F.lit(1)).alias("n"))
    number = F.crc32("f")
    low = F.left("f", F.lit(1)), F.right("f", F.lit(1))
    high = [F.upper(c) for c in low]
    time = F.date_format(F.timestamp_seconds(number), "yyyy-MM-dd'T'HH-mm-ss'Z'")
    across = F.array(
        *[F.concat_ws(sign, *low) for sign in "_-/="],
        *[F.concat_ws(sign, *high) for sign in "_-"], F.concat(low[0], high[1]),
        F.concat_ws("-", low[0], number, low[1]), F.concat_ws("_", high[0], number, high[1]),
        F.concat(low[0], number % 100, low[1]), time)
    # As often as the forms would hold them, most having two words.
    inside = F.concat(F.array_repeat("f", 12), F.array_repeat(F.upper("f"), 7),
                      F.array_repeat(F.initcap("f"), 2))
    made = letters.select(F.explode(F.when(F.col("ends"), across).otherwise(inside))
                          .alias("found"), F.lit(False).alias("secret"), "n")
    digests = letters.select(F.base64(F.unhex(F.sha2("f", 256))).alias("found"),
                             F.lit(True).alias("secret"), F.lit(1).cast("long").alias("n"))
    known = values.where(F.col("found").rlike("[0-9]")).distinct().select(
        "found", F.lit(True).alias("secret"), F.lit(1).cast("long").alias("n"))
    return made.unionByName(digests).unionByName(known)


def _pairs(string: Column) -> Column:
    """Neighbouring characters as numbers below SYMBOLS squared."""
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""),
                        lambda c: F.ascii(c) - FIRST)
    return bind(codes, lambda c: F.transform(
        F.sequence(F.lit(0), F.size(c) - 2),
        lambda i: F.get(c, i) * SYMBOLS + F.get(c, i + 1)))


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character following each other.

    ``samples`` holds strings ``found`` labelled ``secret``, of weight ``n``.  Counts are
    made on all samples; at most 2 * 94 * 94 of them reach the driver.
    Where a character has rarely been seen, the chance of the next one leans
    on how common that is by itself.
    """
    pairs: Counter = Counter()
    before: Counter = Counter()
    after: Counter = Counter()
    for row in (samples.select("secret", "n", F.explode(_pairs(F.col("found"))).alias("pair"))
                .groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect()):
        secret, pair, n = row["secret"], row["pair"], row["n"]
        pairs[secret, pair] = n
        before[secret, pair // SYMBOLS] += n
        after[secret, pair % SYMBOLS] += n
        after[secret] += n

    def chance(secret: bool, pair: int) -> float:
        common = (after[secret, pair % SYMBOLS] + 1) / (after[secret] + SYMBOLS)
        return ((pairs[secret, pair] + LEAN * common)
                / (before[secret, pair // SYMBOLS] + LEAN))
    return [math.log(chance(True, p) / chance(False, p)) for p in range(SYMBOLS ** 2)]


def likelihood_ratio(string: Column, ratios: list[float]) -> Column:
    """Mean ratio over the string's neighbouring characters."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    return bind(_pairs(string), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda a, p: a + F.get(table, p)) / F.size(pairs))


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each known kind, and ``random``: further strings
    that look like secrets.

    Strings without a letter are numbers, not secrets.  A null text counts as
    empty.  Rows with the same id or text are each scanned by themselves.
    """
    scanned = materialize(scan(docs), "secrets")
    ratios = pair_ratios(samples(docs, scanned.select(F.explode("values").alias("found"))))
    more = F.filter("strings", lambda s: F.when(
        s["found"].rlike("[A-Za-z]"), likelihood_ratio(s["found"], ratios) >= MIN_RATIO)
        .otherwise(False))
    return scanned.select("doc_id", *KINDS, labelled(more, "random").alias("random"))


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets(read_table(spark, data_dir, "documents"))
    place = F.array(*map(F.lit, (*KINDS, "random")))

    def in_order(*kinds: str) -> Column:
        """Spans by start, then kind as listed."""
        keyed = F.sort_array(F.transform(F.concat(*kinds), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(place, s["kind"]).alias("nth"),
            s["kind"].alias("kind"), s["end"].alias("end"))))
        return written(F.transform(keyed, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(in_order(*KINDS), 256).alias("base_sha256"),
        in_order(*KINDS, "random").alias("spans"))
