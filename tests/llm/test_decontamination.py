"""Benchmark passages against a plain search for every window."""

import hashlib
import re

from shelfwise.llm.decontamination import benchmark_passages
from shelfwise.llm.queries import benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def search(docs, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        found = words(text)
        hit, listed = set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    listed |= windows[window]
        out.append((doc, len(found), len(hit), sorted(str(i) for i in listed if i is not None)))
    return out


def test_odd_rows(spark):
    # texts made up for the test
    passage = "Which of the Seven small planets has no moon at all, É or Σ? Choose one, and say why it is so."
    items = [(1, passage), (1, "another text under the same id"), (2, passage.upper()), (30, "to be"), (4, None), (5, " .. "), (None, "nobody owns these words"),
             (None, None), (7, "a a a a a a a a a a a a"), (8, "four words are here"), (9, "Übergrößen"), (1, passage)]
    docs = [(1, passage), (1, f"x {passage} y {passage}"), (None, passage), (2, passage[8:80]), (3, passage.replace("moon", "sun")), (4, None), (5, ""),
            (6, "to BE or not to be; four, words: are here nobody owns these words"), (7, "a " * 30), (8, "übergrößen Übergrößen ÜBERGRÖSSEN"),
            (9, "filler and more " * 9000 + passage), (10, "Which of"), (6, "to BE or"), (6, "to BE or"), (11, "four words are"), (12, "\x00!")]
    frames = (spark.createDataFrame([(i, t, "extra") for i, t in rows], f"{name} long, text string, words string").repartition(3)
              for name, rows in (("doc_id", docs), ("item_id", items)))
    found = benchmark_passages(*frames)
    assert sorted(str(tuple(r)) for r in found.collect()) == sorted(str(r) for r in search(docs, items))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(docs, items).collect()] == [(1, 2, 0, [])]
    assert benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_whole_tables(spark, base):
    docs, items = (spark.read.parquet(f"{base}/{name}.parquet").select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = {r[0]: r for r in search(docs, items)}
    found = benchmark_contamination(spark, base).collect()
    assert len(found) == len(docs) and any(r.contaminated for r in found)
    for r in found:
        _, n, hit, listed = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(listed), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
