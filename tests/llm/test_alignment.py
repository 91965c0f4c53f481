"""Token alignment against all pairs of overlapping tokens, found with the tokenizers' own libraries."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwise.llm import alignment
from shelfwise.llm.queries import aligned_tokens

# texts made up for the test: odd white space, special-token strings, signs of the tokenizers themselves, wide characters
TEXTS = [None, "", " ", "a", "  a  b ", "It's 12,345.67 o'clock", "a<|endoftext|> <s></s> <0x41>b", "x ▁ y", "▁",
         "日本語　テスト 𝟘 é ñandú", "a\n\n b\tc\r\n\x00 d", "unbelievable internationalisation " * 300, "z" * 2000,
         "same text", "same text", "<unk> ⁇ ½ ﬁ"]


@pytest.fixture(scope="module")
def expected(byte_bpe, piece_bpe):
    """What the operator should find in a list of texts."""
    tokenizer, model = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=piece_bpe)
    tokenizer.encode_special_tokens = True
    # the characters that stand for bytes, as the library spells characters that hold every byte of UTF-8
    spell, values = ByteLevel(add_prefix_space=False, use_regex=False), {}
    for text in [*map(chr, range(0x800)), *map(chr, range(0x800, 0xD800, 64)), *map(chr, range(0xE000, 0x10000, 64)),
                 *map(chr, range(0x10000, 0x110000, 4096))]:
        values |= {c: bytes([b]) for c, b in zip(spell.pre_tokenize_str(text)[0][0], text.encode(), strict=True)}

    def ranges(parts):
        at, out = 0, []
        for part in parts:
            out.append((at, at + len(part)))
            at += len(part)
        return out

    def tokens(text):
        if not text:
            return None
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        bytes_a = [b"".join(values[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return None
        return a, b, ranges(bytes_a), ranges(bytes_b)

    def find(texts):
        found, counts = [], Counter()
        for text in texts:
            parts = tokens(text)
            if parts is None:
                found.append(None)
                continue
            a, b, at_a, at_b = parts
            links, low = [], 0
            for i, (s, e) in enumerate(at_a):
                while at_b[low][1] <= s:
                    low += 1
                j = low
                while j < len(b) and at_b[j][0] < e:
                    links.append((a[i], b[j]))
                    j += 1
            counts.update(links)
            groups, x, y = [], 0, 0
            for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
                i, j = x, y
                while i < len(a) and at_a[i][1] <= end:
                    i += 1
                while j < len(b) and at_b[j][1] <= end:
                    j += 1
                groups.append(f"{','.join(map(str, a[x:i]))}|{','.join(map(str, b[y:j]))}")
                x, y = i, j
            found.append((len(a), len(b), links, groups))
        best = {}
        for (_, b), n in counts.items():
            best[b] = max(best.get(b, 0), n)
        return [(0, 0, 0, 0, 0, 0, "") if f is None else (
            f[0], f[1], len(f[3]), len(f[2]), sum(counts[x] == best[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), ";".join(f[3]))
            for f in found]

    return find


def rows_of(docs, byte_bpe, piece_bpe, common):
    encoded = alignment.encode_documents(docs, byte_bpe, piece_bpe)
    pairs = alignment.pair_counts(encoded, byte_bpe, piece_bpe)
    support = alignment.link_support(encoded, pairs, byte_bpe, piece_bpe, common)
    groups = alignment.aligned_groups(encoded, byte_bpe, piece_bpe)
    same = F.expr("doc_id <=> _id and digest = _digest")
    return groups.join(support.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}), same).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()


@pytest.mark.parametrize("common", [0, 20, alignment.COMMON])
def test_same_as_all_overlapping_pairs(spark, byte_bpe, piece_bpe, expected, common):
    rows = [(i if i != 3 else None, text, "extra") for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "extra"), (5, "another text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(3)
    found = sorted(map(str, (tuple(r) for r in rows_of(docs, byte_bpe, piece_bpe, common))))
    assert found == sorted(str((r[0], *e)) for r, e in zip(rows, expected([r[1] for r in rows])))


def test_empty_table(spark, byte_bpe, piece_bpe):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rows_of(docs, byte_bpe, piece_bpe, 10) == []


def test_stretches_change_nothing(spark, byte_bpe, piece_bpe, monkeypatch):
    import numpy as np
    rng = np.random.default_rng(1)
    ends = [np.sort(np.append(rng.choice(np.arange(1, 5000), n, replace=False), [2000, 5000])) for n in (900, 1300)]
    ends = [np.unique(e) for e in ends]
    first = np.array([0, np.searchsorted(ends[0], 2000) + 1, len(ends[0])])
    whole = None
    for stretch in (10_000, 256, 7, 1):
        monkeypatch.setattr(alignment, "STRETCH", stretch)
        a, b, *cuts = alignment.merge(*ends, first)
        found = sorted(zip(a.tolist(), b.tolist())), [c.tolist() for c in cuts]
        assert whole is None or found == whole
        whole = found


def test_digests_of_a_whole_table(spark, base, expected):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").where("length(text) < 6000").collect()]
    found = {r.doc_id: r for r in aligned_tokens(spark, base).collect()}
    assert len(found) == spark.read.parquet(f"{base}/documents.parquet").count()
    for (i, _), e in zip(texts, expected([t for _, t in texts])):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == e[:4]
        assert r.n_best <= r.n_links <= r.count_sum or not r.n_links
        assert r.groups_sha256 == (hashlib.sha256(e[6].encode()).hexdigest() if e[6] else "")
