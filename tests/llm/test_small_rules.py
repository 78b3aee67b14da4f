"""Order of spans, line breaks in pages, vectors of extreme size."""

import random

import pytest
from pyspark.sql import functions as F

from saldo.llm.neighbours import cosine
from saldo.llm.secrets import secrets_query
from saldo.llm.web_text import main_texts


def test_spans_of_all_kinds_stand_by_their_start(spark, tmp):
    """Random strings, made up for this test, before and after a made-up password."""
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=28))
    rows = [(i, f"take {key()} then password={key()} and {key()} ok") for i in range(60)]
    word = lambda: "".join(rng.choices(("re", "la", "tion", "men", "ist", "er", "al"), k=8))
    rows.append((99, " ".join(word() for _ in range(500))))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp}/documents.parquet")
    spans = [r["spans"].split(",") for r in secrets_query(spark, tmp).where("doc_id < 99").collect()]
    starts = [[int(s.split(":")[1]) for s in row] for row in spans]
    assert all(s == sorted(s) for s in starts)
    assert any(row[0].startswith("random") and len(row) > 1 for row in spans)


def test_line_breaks_part_words(spark):
    html = "<html><body><article><p>one<br>two<br/> three</p><p>four</p></article></body></html>"
    row = main_texts(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
                     ).first()
    assert row["text"] == "one two three\nfour"


@pytest.mark.parametrize("size", [1e-320, 1e-170, 1.0, 1e170, 1e308])
def test_cosine_of_vectors_of_any_size(spark, size):
    df = spark.createDataFrame([([0.75 * size, size], [1.0, 0.0])], "a array<double>, b array<double>")
    assert df.select(cosine(F.col("a"), F.col("b"))).first()[0] == pytest.approx(0.6, rel=1e-3)
