"""Operators on documents, against plain versions on rows made up here."""

import random

import pytest

from saldo.llm import near_duplicates
from saldo.llm.common import ranked
from saldo.llm.lines import drop_repeated_lines, keep_fresh_lines
from saldo.llm.mixing import mix, repeat_to_targets
from saldo.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from saldo.llm.quality import host_verdicts, judge, keep_good_documents, measure
from saldo.llm.sharding import assign_shards, claimed_slots

DOCS = "doc_id long, text string, source string, n_words string"


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and repeated ones, a long text, and a column
    named like one that the operators add."""
    rows = [(1, _text(1, 60), "a", "x"), (2, _text(1, 60).upper(), "a", "x"),
            (3, _text(1, 60) + " tail", "b", "x"), (4, None, "b", None),
            (5, "", None, "x"), (6, "\n \t", "c", "x"), (7, _text(7, 9000), None, "x"),
            (8, _text(8, 40), "c", "x"), (8, _text(8, 40), "c", "x"),
            (None, _text(9, 30), "c", "x"), (10, "one two", "a", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_stages_keep_columns_and_take_empty_tables(spark, docs):
    for stage in (keep_good_documents, keep_fresh_lines, keep_one_of_each_group,
                  repeat_to_targets):
        assert stage(docs).schema.simpleString() == docs.schema.simpleString()
        assert stage(docs.limit(0)).count() == 0


def test_ranks_span_tasks_and_treat_null_as_a_group(spark):
    rows = [(g, i) for g in ("a", None) for i in range(500)]
    got = ranked(spark.createDataFrame(rows, "g string, i int").repartition(7),
                 ["g"], ["i"]).collect()
    assert len(got) == 1000 and all(r["rank"] == r["i"] for r in got)


def test_quality_measures(spark):
    words = "a b c d e f a b c d e".split()
    text = " ".join(words) + "\nsame line\n\nsame line\n# x"
    row = measure(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert row[0][1:] == (17, 11 + 16 + 2, 1, 1, 10)
    assert row[1][1:] == (0, 0, 0, 0, 0)


def test_distrusted_hosts_lose_documents_that_break_any_rule(spark):
    good, weak, bad = _text(1, 50), _text(2, 50) + " #" * 9, "short"
    rows = ([("bad", bad)] * 30 + [("bad", weak), ("bad", good)]
            + [("fine", good)] * 60 + [("fine", weak)])
    measured = measure(spark.createDataFrame(rows, "source string, text string"))
    got = {(r.source, r.text): r.kept
           for r in judge(measured, host_verdicts(measured)).collect()}
    assert got == {("bad", bad): False, ("bad", weak): False, ("bad", good): True,
                   ("fine", good): True, ("fine", weak): True}


def _near(a, b):
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    x, y = a[same:], b[same:]
    return a == b or x[1:] == y[1:] or x[1:] == y or x == y[1:]


def test_line_dedup_equals_plain_version(spark):
    rng = random.Random(3)
    base = [_text(i, rng.choice([3, 6, 10, 11, 40])).split() for i in range(12)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(4):
            w = list(rng.choice(base))
            at = rng.randrange(len(w))
            edit = rng.randrange(5)
            w[at:at + (edit in (1, 2))] = ["new"] * (edit in (2, 3))
            lines.append(" ".join(w))
        rows.append((doc, "\n".join(lines)))
    seen, want = [], {}
    for doc, text in rows:
        kept = []
        for line in text.split("\n"):
            w = line.split()
            gone = len(w) >= 5 and any(
                w == x or min(len(w), len(x)) >= 10 and _near(w, x) for x in seen)
            seen.append(w)
            if not gone:
                kept.append(line)
        want[doc] = "\n".join(kept)
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_line_dedup_on_odd_rows(docs):
    got = {(r.doc_id, r.source): r for r in drop_repeated_lines(docs).collect()}
    assert got[4, "b"].text is None and got[5, None].text == ""
    assert got[6, "c"].text == "\n \t"
    assert got[2, "a"].text == "" and got[2, "a"].n_dropped == 1
    assert got[3, "b"].text == ""  # one word more than the first
    assert got[8, "c"].text and got[None, "c"].text


def test_near_duplicates_on_odd_rows(docs):
    got = {r.doc_id: (r.component_id, r.kept)
           for r in near_duplicate_groups(docs).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (1, False), 4: (4, True),
                   5: (5, True), 6: (6, True), 7: (7, True), 8: (8, True),
                   None: (None, True), 10: (10, True)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for family in range(12):
        words = _text(family, 80).split()
        for _ in range(8):
            w = list(words)
            for _ in range(rng.randrange(6)):
                w[rng.randrange(len(w))] = "x%d" % rng.randrange(99)
            texts.append(" ".join(w))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(77)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicate_groups(rows, width=4).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


@pytest.mark.parametrize("crowd, block", [(1000, 1 << 25), (1 << 30, 1 << 21)])
def test_copies_that_only_resemble_their_original_are_found(
        spark, monkeypatch, crowd, block):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for copy in range(3000):  # 90 of 110 words shared with the original
        words = list(base)
        for at in rng.sample(range(100), 10):
            words[at] = f"c{copy}x{at}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicate_groups(rows, width=1)
    assert got.where("component_id = 0").count() == len(texts)


def test_mix_meets_targets_without_repeating_too_often(spark):
    rows = [(i, "w " * (i % 40 + 1), "abc"[(i % 10) % 3]) for i in range(3000)]
    rows += [(5000, "w", "tiny"), (5001, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(table).toPandas()
    assert len(got) == 3002 and got.copies.max() <= 3
    assert got.groupby("source").target.first()["tiny"] == 3  # three times its size
    assert abs(got.groupby("source").target.first().sum() - got["size"].sum()) < 1e-6
    by = got.assign(taken=got.copies * got["size"]).groupby("source")
    assert ((by.taken.sum() - by.target.first()).abs() <= 40).all()
    again = mix(table.repartition(5)).toPandas()
    key = ["doc_id", "copies"]
    assert sorted(map(tuple, got[key].values)) == sorted(map(tuple, again[key].values))


def test_shards_get_equal_slots_and_few_documents_move(spark, docs):
    names = [f"s{i}" for i in range(10)]
    before = claimed_slots(names, 10_007)
    counts = [before.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    after = claimed_slots(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    with pytest.raises(ValueError):
        claimed_slots(names, 10_000)
    placed = assign_shards(docs)
    assert placed.columns == docs.columns + ["shard"]
    assert placed.count() == docs.count()
    assert len({r.shard for r in placed.where("doc_id = 8").collect()}) == 1
