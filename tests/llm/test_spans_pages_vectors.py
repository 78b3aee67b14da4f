"""Scans, page texts, packing and neighbour search on rows made up here."""

import base64
import hashlib
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saldo.llm.neighbours import nearest
from saldo.llm.packing import pack_documents, plan, token_pieces
from saldo.llm.personal_data import personal_data, personal_data_query
from saldo.llm.secrets import secrets, secrets_query
from saldo.llm.spans import SPAN, crossing, matches
from saldo.llm.web_text import Page, main_texts

TEXTS = "doc_id long, text string"


def test_matches_are_placed_in_code_points(spark):
    texts = ["é😀ab1 22", "", "333", "no", "1" * 5 + " 2" * 300]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in rows.select("text", matches(F.col("text"), "[0-9]+").alias("m")).collect():
        want = [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", r.text)]
        assert [(s.start, s.end, s.found) for s in r.m] == want


def test_personal_data_formats_and_context(spark):
    # Names, numbers and addresses are made up for the test.
    rows = [(i, f"write to member number {4111111111111111} or a{i}@b.org")
            for i in range(2)]
    rows += [(10 + i, f"my member number +1 (234) 555-{1000 + i} ok") for i in range(9)]
    rows += [(30, "my member number QX-7781234 ok"), (31, "room number 7781234"),
             (32, None), (33, "256.1.1.1 and 10.0.0.1 and 4111-1111-1111-1112")]
    got = {r.doc_id: r for r in
           personal_data(spark.createDataFrame(rows, TEXTS)).collect()}
    assert len(got[0].email) == len(got[0].card) == 1
    assert [(s.start, s.end) for s in got[30].id] == [(17, 27)]
    assert not got[31].id and not got[32].email
    assert [(s.start, s.end) for s in got[33].ip] == [(14, 22)] and not got[33].card


def test_crossing_spans(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(60):
        cuts = sorted(rng.sample(range(60), 2 * rng.randrange(12)))
        own = [(a, b, "x", "") for a, b in zip(cuts[::2], cuts[1::2])]
        others = [(a, a + rng.randrange(1, 9), "y", "")
                  for a in rng.choices(range(60), k=rng.randrange(6))]
        rows.append((own, others))
    got = spark.createDataFrame(rows, f"own {SPAN}, others {SPAN}").select(
        "own", "others", crossing(F.col("own"), F.col("others")).alias("c")).collect()
    for r in got:
        assert [(s.start, s.end, s.crosses) for s in r.c] == [
            (s.start, s.end, any(o.start < s.end and s.start < o.end for o in r.others))
            for s in r.own]


def test_identifiers_found_in_one_round_lead_to_the_next(spark):
    # Names and numbers are made up for the test.
    rows = [(i, f"my member number +1 (234) 555-{1000 + i} ok") for i in range(4)]
    ids = [f"QX-77812{i}" for i in range(10, 15)]
    rows += [(10 + i, f"my member number {x} ok") for i, x in enumerate(ids)]
    rows += [(20 + i, f"as badge holder {x} said") for i, x in enumerate(ids)]
    rows += [(30, "as badge holder ZK-9900112 said"), (31, "room number 7781234")]
    # Five trusted numbers stand after "sold for", but more ordinary ones do.
    rows += [(40 + i, f"it sold for {x} then") for i, x in enumerate(ids)]
    rows += [(50 + i, f"it sold for {i + 1},500.00 then") for i in range(9)]
    rows += [(60, "it sold for 1234567 then")]
    # The third number stands after the second.
    rows += [(70, "id: +1 234 555 7000, id: +1 234 555 7001, id: +1 234 555 7002, "
                  "id: +1 234 555 7003, id: 7712345 id: 7712346 id: 7712347")]
    got = {r.doc_id: [(s.start, s.end) for s in r.id] for r in
           personal_data(spark.createDataFrame(rows, TEXTS)).collect()}
    assert got[10] == [(17, 27)] and got[20] == [(16, 26)] and got[30] == [(16, 26)]
    assert not got[31] and not got[60]
    assert len(got[70]) == 3


def plain_spans(text: str, kinds: dict) -> list:
    """``(kind, start, end)`` by kind, from patterns with a check of the match."""
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text) if valid(m)]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def only_digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda m: 16 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(only_digits(m)) <= 15)}
SECRET = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}


def test_written_spans_equal_plain_patterns(spark, tmp):
    # Texts are random pieces of made-up addresses, numbers and keys.
    rng = random.Random(6)
    parts = ["a.b@c-d.org", "@", ".", " ", "é", "10.0.0.1", "300.1.1.1", "+1 234 555-7000",
             "4111111111111111", "4111 1111 1111 1112", "-", "+", "7", "token", "=", ": ",
             "'", "Api_Key=", "abcdef", "0123456789abcdef", "AKIA", "Q7" * 8, "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(400)]
    spark.createDataFrame(rows + [(400, None)], TEXTS).write.parquet(
        os.path.join(tmp, "documents.parquet"))
    texts = dict(rows) | {400: ""}
    for query, kinds in ((personal_data_query, PERSONAL), (secrets_query, SECRET)):
        got = query(spark, tmp).collect()
        assert len(got) == len(texts)
        for r in got:
            want = plain_spans(texts[r.doc_id], kinds)
            if kinds is SECRET:
                want.sort(key=lambda s: (s[1], list(kinds).index(s[0])))
            joined = [":".join(map(str, s)) for s in want]
            assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
            assert [s for s in r.spans.split(",") if s.split(":")[0] in kinds] == joined
            assert [r[f"n_{k}"] for k in kinds] == [
                sum(s[0] == k for s in want) for k in kinds]


def test_identifiers_of_usual_forms_are_no_secrets(spark):
    # Words as in ordinary texts; keys are random strings made up for the test.
    text = ("The maximum number of connections in the international order is counted "
            "for every request and its response, until the next session has started "
            "and an account with a valid address can open it again from any region. "
            "Requests are named after their customers, numbers and dates of creation.")
    plain = ["MAX_CONNECTION_COUNT", "INTERNATIONALIZATION", "order-12345-2024-eu",
             "2024-01-15T10-30-00Z", "maxConnectionCount", "customer_address_region",
             "creation/dates/2024", "1234567890123456"]
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=k)) for k in (12, 14, 20, 32, 40)]
    rows = [(0, text)] + [(1 + i, f"see {x} here") for i, x in enumerate(plain + keys)]
    got = {r.doc_id: r.random for r in secrets(spark.createDataFrame(rows, TEXTS)).collect()}
    assert [x for i, x in enumerate(plain) if got[1 + i]] == []
    assert [x for i, x in enumerate(keys) if not got[1 + len(plain) + i]] == []
    assert secrets(spark.createDataFrame([], TEXTS)).count() == 0
    assert personal_data(spark.createDataFrame([], TEXTS)).count() == 0


def test_secret_formats_and_random_strings(spark):
    # Keys and passwords are random strings made up for the test.
    rng = random.Random(1)
    key = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnop"
                                        "qrstuvwxyz0123456789", k=n))
    syllables = "con tra ver sion na tu ral is ter men".split()
    word = lambda: "".join(rng.choices(syllables, k=7))
    rows = [(i, f"api_key = '{key(40)}' {word()} {word()}") for i in range(300)]
    rows += [(1000 + i, f"{word()} {key(40)} {word()}") for i in range(50)]
    rows += [(2000 + i, f"{word()}_{word()} 12345678901234567890") for i in range(50)]
    rows += [(3000, None), (3001, "AKIA" + "Q7" * 8 + " password: abc " + "0f" * 12)]
    got = {r.doc_id: r for r in secrets(spark.createDataFrame(rows, TEXTS)).collect()}
    assert all(len(got[i].assign) == 1 for i in range(300))
    assert sum(len(got[1000 + i].random) for i in range(50)) >= 45
    assert sum(len(got[2000 + i].random) for i in range(50)) <= 2
    assert [len(got[3001][k]) for k in ("assign", "access", "hex")] == [0, 1, 1]


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We value your privacy, really we do.</div>
<div class="story"><h2>Title &amp; more</h2><div><p>First <b>para</b>graph, with
 enough &eacute;&nbsp;words to count.<p>Second paragraph, with enough words too.</div>
<div><p>A third one in another part, with enough words.</p></div></div>
<section id="comments"><p>A reader says this is a very good story.</p></section>
<form>Your name <input name=n></form><footer>Imprint</footer></body></html>"""


def test_page_texts(spark):
    want = ("Title & more\nFirst paragraph, with enough é words to count.\n"
            "Second paragraph, with enough words too.\n"
            "A third one in another part, with enough words.")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 2000 + "a<b")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(table).collect()}
    assert got == {1: want, 2: "", 3: "", 4: "a"}
    assert Page("just <i>text</i>").main_text() == "just text"


def test_layout_names_do_not_drop_the_article():
    aside = '<div class="sidebar"><p>Elsewhere on this site.</p></div>'
    text = "A long enough paragraph of the story itself."
    for opening, closing in (('<div class="content has-sidebar">', "</div>"),
                             ('<article class="post comments-open">', "</article>"),
                             ('<div id="widget"><article>', "</article></div>"),
                             ('<div class="social">', "</div>")):
        page = f"<body>{opening}<p>{text}</p><p>{text}</p>{closing}{aside}</body>"
        assert Page(page).main_text() == f"{text}\n{text}"


def test_sections_in_wrappers_of_their_own_are_all_taken():
    parts = [[f"Paragraph {i} of part {part}, with enough words to count."
              for i in range(2 + part)] for part in range(3)]
    page = "<ul><li><a href=/>Home</a><li><a href=/b>More</a></ul>" + "".join(
        "<section><div class=container>" + "".join(f"<p>{p}</p>" for p in part)
        + "</div></section>" for part in parts)
    assert Page(page).main_text() == "\n".join(p for part in parts for p in part)


def test_density_decides_inside_main():
    story = "".join(f"<p>Sentence {i} of the story, long enough to count.</p>"
                    for i in range(6))
    want = [f"Sentence {i} of the story, long enough to count." for i in range(6)]
    links = "<ul>" + "".join(f"<li><a href=/{i}>Another story {i}</a></li>"
                             for i in range(5)) + "</ul>"
    short = "<p>Yes.</p><p>See <a href=/x>this</a>.</p>"
    for page in (f"<main><article>{story}{short}</article><h3>More from us</h3>{links}</main>",
                 f"<main>{story}{short}<div><h3>More from us</h3>{links}</div></main>"):
        assert Page(page).main_text().split("\n") == want + ["Yes.", "See this."]
    two = f"<article>{story}</article><article>{story}</article><article>{links}</article>"
    assert Page(two).main_text().split("\n") == want * 2
    assert Page("<main>one<br>two</main>").main_text() == "one two"


def test_plan_fills_sequences_without_overlap():
    rng = random.Random(2)
    for capacity in (10, 64):
        counts = {n: rng.randrange(40) for n in range(1, capacity + 1)}
        filled: dict[int, list] = {}
        rows = plan(counts, capacity)
        for n, count in counts.items():
            own = rows[rows[:, 0] == n]
            for rank in range(count):
                _, first, per, sequence, offset = own[own[:, 1] <= rank][-1]
                at = sequence + (rank - first) // per
                filled.setdefault(at, []).append(
                    (offset + (rank - first) % per * n, n))
        for pieces in filled.values():
            end = 0
            for offset, n in sorted(pieces):
                assert offset == end
                end += n
            assert end <= capacity
        gaps: list[int] = []  # best fit, longest piece first
        for n in sorted(counts, reverse=True):
            for _ in range(counts[n]):
                gap = min((g for g in gaps if g >= n), default=capacity)
                if gap in gaps:
                    gaps.remove(gap)
                gaps.append(gap - n)
        assert len(filled) <= len(gaps)


def test_packed_ids_decode_to_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: "a b  c\n\n d é😀" * 400, 2: None, 3: "", 4: " x", 5: "one two " * 90}
    table = spark.createDataFrame(list(texts.items()), TEXTS)
    pieces = token_pieces(table, path, 128).collect()
    with open(path, "rb") as lines:
        tokens = {int(r): base64.b64decode(t) for t, r in map(bytes.split, lines)}
    for doc, text in texts.items():
        own = sorted((p.piece, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        ids = np.frombuffer(b"".join(b for _, b in own), "<u4")
        assert ids[-1] == 2
        assert b"".join(tokens[i] for i in ids[:-1]).decode() == (text or "")
        assert all(len(b) == 4 * 128 for _, b in own[1:])
    packed = pack_documents(table, path, 128).collect()
    assert len(packed) == len(pieces)


def test_added_tokens_get_their_own_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n\n y",
             "<|endoftext |>"]
    table = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    pieces = token_pieces(table, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    got = {p.doc_id: np.frombuffer(p.ids, "<u4")[:-1].tolist() for p in pieces}
    assert got == {i: full.encode(t).ids for i, t in enumerate(texts)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(600, 16))
    v[100:130] = v[100]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16),
           (850, [1.0, None] * 8), (900, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        want = np.lexsort((np.arange(600), -score))[:5]
        own = got[got.query_id == q].sort_values("rank")
        hits += len(set(want) & set(own.vec_id))
        assert np.allclose(own.score, unit[own.vec_id] @ unit[q])
    assert hits >= 0.9 * 60 and set(got.query_id) == set(range(0, 600, 50))
    assert list(got[got.query_id == 100].sort_values("rank").vec_id) == [101, 102, 103, 104, 105]
    assert nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
