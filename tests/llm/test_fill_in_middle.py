"""Rearranged texts against a plain version, and the way back."""

import hashlib
import re

from pyspark.sql import functions as F

from shelfwise.llm.fill_in_middle import fill_in_middle, original
from shelfwise.llm.queries import fill_in_middle_digests

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# texts made up for the test: odd white space, marks, wide characters, one very long text
TEXTS = [None, "", " ", "a", "  a b  ", "x\n\ty\x0b z\r\n", "a <P> b", "<S>", "half <M a mark>", "日本 語　é 𝟘 ", "\x00 \x1f a",
         "one two three " * 20_000, "one two three", "one two three"]


def plain(doc_id, text, seed):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = draws[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_same_as_plain_version_and_back(spark):
    rows = [(i if i % 17 else None, text, "extra") for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    for seed in (42, 7):
        made = fill_in_middle(docs, seed)
        expected = sorted(str((i, *plain(i, text, seed))) for i, text, _ in rows)
        assert sorted(str(tuple(r)) for r in made.collect()) == expected
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    back = made.select("doc_id", original(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(str, back)) == sorted(str(r) for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_a_whole_table(spark, base):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = fill_in_middle_digests(spark, base).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = plain(r.doc_id, texts[r.doc_id], 42)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
