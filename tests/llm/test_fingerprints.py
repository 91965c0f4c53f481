"""Fingerprints against exact shingle sets."""

import random

from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import compare_with_edited, containment, fingerprint, merged


def shingles(text):
    words = ["", "", "", "", *text.split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_edited_texts_follow_the_id_order(spark):
    # texts made up for the test
    rows = [(i * 3 % 101, "".join(random.Random(i).choices("ab é\n日𝟘", k=i)), "x") for i in range(101)] + [(500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string").repartition(5)
    found = {r.doc_id: r for r in compare_with_edited(docs).collect()}
    ordered = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert found[i].edited == text[:len(text) - half] + after[:half]
        assert found[i].text == text


def test_containment_of_unequal_texts(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    small, large = " ".join(words[3000:7000]), " ".join(words)
    row = spark.createDataFrame([(small, large, " ".join(words[7000:9000] + ["other"] * 2000))], "a string, b string, c string").select(
        *[fingerprint(F.col(c)).alias(c) for c in "abc"]).select(
        containment(F.col("a"), F.col("b")).alias("inside"), containment(F.col("a"), F.col("c")).alias("apart"),
        containment(merged(F.col("a"), F.col("c")), F.col("c")).alias("union"), F.size("b").alias("n")).first()
    exact = len(shingles(small) & shingles(large)) / len(shingles(small))
    assert abs(row.inside - exact) < 0.02 and row.apart == 0 and row.union == 1
    assert abs(row.n - 20_000 / 8) < 200


def test_odd_rows(spark):
    rows = [(None, None), (None, "a"), (1, ""), (1, "a"), (1, "a"), (2, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = compare_with_edited(docs).collect()
    assert len(found) == len(rows)
    assert len({tuple(r.fingerprint) for r in found if r.text == "a"}) == 1
    assert all(r.fingerprint == [] for r in found if not r.text.strip())
    assert compare_with_edited(docs.limit(0)).count() == 0
    assert compare_with_edited(docs.where("doc_id is null")).count() == 2
