"""Removal of lines that repeat across a corpus, exactly or nearly.

A line goes if an earlier line of the corpus has the same words, or the same
but for one word added, left out or changed.  Earlier means a smaller
document id (null last), then a smaller line number.  Case and spacing don't
count.  Lines of few words stay: headings and list marks repeat by right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import bind, materialize, passing_tables, ranked, words
from saldo.tables import read_table

# A line: its words in lower case joined by one space, as two hashes.
_LINE = ["h1", "h2"]
_PLACE = ["doc_id", "version", "line_no"]

# How a line came to a variant, and how those came to it that are within one
# word of the line: a deletion meets a whole line, equal places meet.
_DELETED, _WHOLE, _PLACED = 0, 1, 2
_MEETS = {_DELETED: _WHOLE, _WHOLE: _DELETED, _PLACED: _PLACED}


def _place() -> Column:
    """Where a line stands; the least place is the earliest."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                    "version", "line_no")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines of at least ``min_words`` words with their words.

    The outer explode makes no filter on the exploded expression, which
    would split every text again.
    """
    of_lines = F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"),
                           lambda line: words(F.lower(line)))
    return (docs.select("doc_id", "version",
                        F.posexplode_outer(of_lines).alias("line_no", "words"))
            .where(F.size("words") >= min_words))


def _hashes(tokens: Column) -> list[Column]:
    return [F.xxhash64(tokens).alias("h1"),
            F.xxhash64(F.lit("line"), tokens).alias("h2")]


def _half_keys(tokens: Column) -> Column:
    """Keys of which two lines within one word of each other share one.

    The differing word lies in one half of the longer line, so both lines
    begin or end with the same words, up to half of the longer one's count.
    That number of words is rounded down to a step (its three leading bits).
    The longer line may have one word more than this one and so reach the
    next step; a line just below a step has keys for both.
    """
    def step(half: Column) -> Column:
        bits = F.greatest(F.length(F.bin(half)) - 3, F.lit(0))
        return (half - half % F.pow(F.lit(2), bits).cast("int")).cast("int")

    def ends(w: Column, k: Column) -> list[Column]:
        return [F.xxhash64(F.lit("head"), F.slice(w, F.lit(1), k)),
                F.xxhash64(F.lit("tail"), F.slice(w, F.size(w) - k + 1, k))]

    def keys(w: Column) -> Column:
        own = step(F.floor(F.size(w) / 2))
        longer = step(F.floor((F.size(w) + 1) / 2))
        return F.when(own == longer, F.array(*ends(w, own))).otherwise(
            F.array(*ends(w, own), *ends(w, longer)))
    return bind(tokens, keys)


def _deletion_keys(tokens: Column) -> Column:
    """Hashed variants of a line with up to one word deleted.

    Lines of n words that differ in one are equal once the word at that
    place is deleted from both, so that variant also carries the place.  A
    line of n words with one too many becomes the shorter line once it is
    deleted.  To keep long lines cheap, the n places are cut into about
    sqrt(n) blocks: a variant is a hash of its shortened block and of all
    that stands before and after the block.  The shorter line has a key for
    each block that the deleted word may have stood in.
    """
    def blocks(w: Column, n: Column, missing: int, body) -> Column:
        """``body`` of each block's hashed surroundings, words and start."""
        size = F.ceil(F.sqrt(n)).cast("int")

        def block(k: Column) -> Column:
            start = k * size
            end = F.least(start + size, n) - missing
            around = F.xxhash64(n, k, F.slice(w, F.lit(1), start),
                                F.slice(w, end + 1, n))
            middle = F.slice(w, start + 1, end - start)
            return bind(F.struct(around.alias("around"), middle.alias("words"),
                                 start.alias("start")), body)
        last = F.ceil(n / size).cast("int") - 1
        return F.flatten(F.transform(F.sequence(F.lit(0), last), block))

    def variant(h: Column, how: int) -> Column:
        return F.struct(h.alias("variant"), F.lit(how).alias("how"))

    def shortened(block: Column) -> Column:
        def both(i: Column) -> Column:
            rest = F.xxhash64(block["around"], F.slice(block["words"], F.lit(1), i),
                              F.slice(block["words"], i + 2, F.size(block["words"])))
            return bind(rest, lambda h: F.array(variant(h, _DELETED), variant(
                F.xxhash64(h, block["start"] + i, F.lit("place")), _PLACED)))
        places = F.sequence(F.lit(0), F.size(block["words"]) - 1)
        return F.flatten(F.transform(places, both))

    def whole(block: Column) -> Column:
        none = F.slice(block["words"], F.lit(1), F.lit(0))
        return F.array(variant(F.xxhash64(block["around"], block["words"], none),
                               _WHOLE))

    def keys(w: Column) -> Column:
        return F.concat(blocks(w, F.size(w), 0, shortened),
                        blocks(w, F.size(w) + 1, 1, whole))
    return bind(F.transform(tokens, lambda t: F.xxhash64(t)), keys)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word added, left out or
    changed."""
    def after(same: Column) -> Column:
        tail = lambda w, skip: F.slice(w, same + 1 + skip, F.size(w) + 1)
        return ((tail(a, 1) == tail(b, 1)) | (tail(a, 1) == tail(b, 0))
                | (tail(a, 0) == tail(b, 1)))
    differs = F.array_position(
        F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return (a == b) | bind((differs - 1).cast("int"), after)


def _near_repeats(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """First places of distinct lines that have an earlier line within one word.

    Only lines that share half of their words with another distinct line can
    have one; only these emit their deletion variants.  The earliest line of
    each variant is found by a minimum, never by pairing the lines.
    """
    halves = lines.select(*_LINE, "place", F.explode("halves").alias("half"))
    shared = materialize(
        halves.groupBy("half").agg(F.min("h1").alias("low"), F.max("h1").alias("high"))
        .where("low <> high").select("half"), "shared_halves")
    suspects = (halves.join(shared, "half", "left_semi").groupBy(*_LINE)
                .agg(F.min("place").alias("place")).select("place.*"))
    suspects = materialize(ranked(suspects, [], ["no_id", "doc_id", "version",
                                                 "line_no"], "nth"), "suspect_lines")
    wanted = materialize(suspects.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("line_no", "nth")).alias("wanted"))
        .select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "wanted"),
        "suspects_by_document")
    found_lines = bind(F.split("text", "\n"), lambda x: F.transform(
        "wanted", lambda w: F.struct(w["nth"].alias("nth"),
                                     F.get(x, w["line_no"]).alias("line"))))
    lines = materialize(
        docs.join(wanted.hint("merge"), _same_document())
        .select(F.explode_outer(found_lines).alias("l"))
        .select("l.nth", words(F.lower("l.line")).alias("words"))
        .dropDuplicates(["nth"]), "suspect_words")
    variants = materialize(lines.select("nth", F.explode_outer(
        _deletion_keys(F.col("words"))).alias("v")).select("nth", "v.*"),
        "line_variants")
    first_of = lambda how: F.min(F.when(F.col("how") == how, F.col("nth")))
    earliest = (variants.groupBy("variant")
                .agg(*[first_of(how).alias(f"by_{how}") for how in _MEETS],
                     (F.min("nth") < F.max("nth")).alias("shared"))
                .where("shared").drop("shared"))
    earlier = F.coalesce(*[F.when(F.col("how") == how, F.col(f"by_{met}"))
                           for how, met in _MEETS.items()])
    found = (variants.join(earliest, "variant").withColumn("earlier", earlier)
             .where("earlier < nth").select("nth", "earlier").distinct())
    other = lines.select(F.col("nth").alias("earlier"),
                         F.col("words").alias("earlier_words"))
    near = (found.join(lines, "nth").join(other, "earlier")
            .where(within_one_word(F.col("words"), F.col("earlier_words")))
            .select("nth").distinct())
    return suspects.join(near, "nth", "left_semi").select(*_PLACE)


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v"))


def _repeats(keyed: DataFrame, min_words: int, near_words: int) -> DataFrame:
    """Places of all lines that repeat an earlier one."""
    lines = materialize(_lines(keyed, min_words).select(
        _place().alias("place"), *_hashes(F.col("words")),
        F.when(F.size("words") >= near_words, _half_keys(F.col("words")))
        .alias("halves")), "lines")
    repeated = materialize(
        lines.groupBy(*_LINE)
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first <> last").drop("last"), "repeated_lines")
    exact = (lines.join(repeated, _LINE).where("place <> first")
             .select("place.*").select(*_PLACE))
    return exact.union(_near_repeats(lines, keyed.select("doc_id", "version", "text")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5,
                        near_words: int = 10) -> DataFrame:
    """Documents without the lines that repeat an earlier one.

    Lines of ``min_words`` words or more go if an earlier line has the same
    words; those of ``near_words`` or more also if one differs by one word.
    Adds ``n_lines`` and ``n_dropped``; ``n_chars``, where there is such a
    column, follows the new text.  A null text stays null.  Repeated rows
    (same id and text) count as one document, so neither loses lines to the
    other.  Other columns pass through.
    """
    version = F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("version")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select("doc_id", "text", version, row.alias("__row"))
    with passing_tables(docs.sparkSession):
        dropped = materialize(
            _repeats(keyed, min_words, near_words).groupBy("doc_id", "version")
            .agg(F.collect_set("line_no").alias("dropped"))
            .select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "dropped"),
            "dropped_lines", keep=True)

    def rebuilt(all_lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
        left = F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")
        return F.struct(
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left)
            .alias("text"),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))
            .cast("long").alias("n_dropped"))

    # Only documents that lose a line have a row in the table they are joined to.
    # It grows with the corpus, so it is never broadcast, nor are suspect lines.
    joined = keyed.join(dropped.hint("merge"), _same_document(), "left")
    done = joined.select("__row", F.when(F.col("text").isNotNull(), bind(
        F.split("text", "\n"), rebuilt)).alias("new"))
    out = {"text": F.col("new.text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out["n_chars"] = F.char_length("new.text").cast(kind)
    columns = [out.get(c, F.col(f"__row.`{c}`")).alias(c) for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    count = lambda c: F.coalesce(F.col(f"new.{c}"), F.lit(0)).alias(c)
    return done.select(*columns, count("n_lines"), count("n_dropped"))


def keep_fresh_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with their own columns.

    A document all of whose words stood in repeated lines has nothing left
    to say and goes; one that had no words stays as it was.
    """
    cleaned = drop_repeated_lines(docs)
    left = F.size(words(F.col("text"))) > 0
    return cleaned.where(left | (F.col("n_dropped") == 0)).select(
        *[f"`{c}`" for c in docs.columns])


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
