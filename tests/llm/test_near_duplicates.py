"""Near-duplicate grouping against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from shelfwise.llm import near_duplicates as module
from shelfwise.llm.components import components
from shelfwise.llm.near_duplicates import least_matches, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, key long, lang string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def edited_texts():
    """Texts made up for the test: groups of copies with changed words, and odd ones."""
    rng = random.Random(11)
    texts = ["", None, " \n\t", "a", "A", "a b", "a b c d e", "a b c d E", "a b c d e f", "é É", "word " * 5000]
    for size, edits in [(2, 1), (5, 3), (60, 5), (8, 20)]:
        words = [f"w{rng.randrange(900)}" for _ in range(150)]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
            texts.append("  ".join(copy) if rng.random() < 0.5 else "\n".join(copy).upper())
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, i, None) for i, t in enumerate(texts)]


def test_equals_all_pairs(spark):
    rows = edited_texts()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows)


@pytest.mark.parametrize("hubs", [0, 3])
def test_large_buckets_equal_all_pairs(spark, monkeypatch, hubs):
    """Buckets of many blocks, with and without hubs to connect them in the first round."""
    monkeypatch.setattr(module, "BLOCK", 4)
    monkeypatch.setattr(module, "HUBS", hubs)
    rows = edited_texts()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows)


def test_equals_all_pairs_on_tables(spark, base):
    docs = spark.read.parquet(base.replace("sf0.01", "sf0.001") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "one two three four five six"
    rows = [(4, text, 0, "a"), (4, text, 0, "a"), (9, text, 0, "b"), (None, text, 0, "c"), (None, None, 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect()) == sorted(
        [(0, None, True), (0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)], key=str)
    assert sorted(without_near_duplicates(docs).select("lang").collect(), key=str) == [("a",), ("c",), (None,)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_id_with_several_texts(spark):
    """Links belong to the text they were found for, whatever else has its id."""
    text, other = " ".join(f"w{i}" for i in range(100)), " ".join(f"v{i}" for i in range(100))
    rows = [(1, None), (1, text), (2, text + " x"), (2, other), (2, ""), (3, other + " y"), (4, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n in (1, 4):
        found = near_duplicates(docs.repartition(n)).collect()
        assert sorted(tuple(r) for r in found) == [
            (1, 0, 1, True), (1, 96, 1, True), (2, 0, 2, True), (2, 96, 2, True), (2, 97, 1, False), (3, 97, 2, False), (4, 1, 4, True)]
    assert sorted(without_near_duplicates(docs).collect(), key=str) == sorted(
        [(1, None), (1, text), (2, other), (2, ""), (4, "alone")], key=str)


def test_pruning_bounds_rise_and_stay_below_the_threshold():
    bounds = least_matches()
    assert bounds == sorted(bounds) and all(b < 0.75 * 32 * (i + 1) for i, b in enumerate(bounds))


def test_components_equal_union_find(spark):
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(1000, 1100)]
    least = {x: x for p in pairs for x in p}
    for _ in range(len(least)):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {k: v for k, v in least.items() if k != v}
