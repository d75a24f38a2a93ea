"""Fingerprints against the shingles that they stand for."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidings.llm import sketches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def pairs(spark, texts):
    rows = [(i, a, b, "x") for i, (a, b) in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, a string, b string, fingerprint string")
    return sketches.add_fingerprints(sketches.add_fingerprints(table, "a"), "b", "other")


def compare(df):
    a, b = F.col("fingerprint"), F.col("other")
    return df.select(sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(a)).collect()


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choices("abc", k=rng.randrange(9)))
    texts = [(text(), text()) for _ in range(200)] + [(None, ""), (None, "a"), ("a", None), (" ,\n", "..."), ("É a-B", "é A b")]
    for (a, b), found in zip(texts, compare(pairs(spark, texts))):
        a, b = shingles(a), shingles(b)
        assert tuple(found) == pytest.approx((len(a & b) / len(a | b) if a | b else 1, len(a & b) / len(a) if a else 1, len(a)))


def test_long_texts_are_estimated(spark):
    rng = random.Random(2)
    words = [str(rng.random()) for _ in range(12_000)]
    texts = [(" ".join(words[:n]), " ".join(words[n // 2:n // 2 + m])) for n in (600, 3000, 8000) for m in (300, 2000, 4000)]
    for (a, b), (alike, inside, count) in zip(texts, compare(pairs(spark, texts))):
        a, b = shingles(a), shingles(b)
        assert alike == pytest.approx(len(a & b) / len(a | b), abs=0.15)
        assert inside == pytest.approx(len(a & b) / len(a), abs=0.25)
        assert count == pytest.approx(len(a), rel=0.3)


def test_merged_parts_equal_the_sketch_of_all(spark):
    rng = random.Random(3)
    parts = [[rng.randrange(-2**63, 2**63) for _ in range(rng.choice([0, 3, 128]))] for _ in range(40)]
    rows = [(i % 3, sorted(p)) for i, p in enumerate(parts)] + [(9, []), (9, [])]
    table = spark.createDataFrame(rows, "doc_id int, fingerprint array<long>")
    found = {r[0]: r[1] for r in sketches.merge_parts(table, "doc_id").collect()}
    assert found == {k: sorted({h for i, p in rows if i == k for h in p})[:128] for k in (0, 1, 2, 9)}
    two = table.where("doc_id = 0").limit(2).select(F.collect_list("fingerprint").alias("f")).select(sketches.merge(F.get("f", F.lit(0)), F.get("f", F.lit(1))))
    assert two.first()[0] == sorted({*parts[0], *parts[3]})[:128]


def test_fingerprints_as_text(spark):
    df = spark.createDataFrame([([-1, 10],), ([],)], "f array<long>")
    assert [r[0] for r in df.select(sketches.as_text(F.col("f"))).collect()] == ["f" * 16 + "0" * 15 + "a", ""]
    assert sketches.add_fingerprints(df.selectExpr("'x' AS text").limit(0)).count() == 0
