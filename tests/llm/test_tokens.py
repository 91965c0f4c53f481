"""Packing and token-id files against the tokenizers library."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.encoding import TextEncoder
from shelfwise.llm.packing import pack_documents, pack_lengths
from shelfwise.llm.token_files import read_token_files, write_token_files

# texts made up for the test: odd white space, special-token strings, signs, very long words
TEXTS = ["", None, " ", "a", "  a  b ", "a\n b\n\nc \nd", "x   y\t z", "it's 's ’s été", "a<|endoftext|> <|endoftext|>b",
         "café au lait « ici »", "日本語 　 12 34,56.", "a\x1c b\x85 c\r\nd", "z" * 3000, "one two three " * 900,
         "one two three " * 900, "!!! ??? &&&word### (x)"]


def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def frame(spark):
    rows = [(i * 3, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_pieces_hold_every_id_once(spark, byte_bpe):
    rows = pack_documents(frame(spark), byte_bpe, capacity=64).collect()
    ids = expected(byte_bpe)
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id // 3]) and r.length == len(r.ids) // 4 > 0
    assert {k: sum((p for _, p in sorted(v)), []) for k, v in docs.items()} == {i * 3: x for i, x in enumerate(ids)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_little_padding():
    lengths = np.random.default_rng(3).lognormal(6.6, 1, 2000).astype(int) + 1
    pieces = pack_lengths(lengths, 1024)
    windows = pieces[:, 3].max() + 1
    assert pieces[:, 2].sum() == lengths.sum() > 0.999 * windows * 1024 - 1024


def test_files_round_trip_in_document_order(spark, byte_bpe, tmp_path):
    rows = read_token_files(write_token_files(frame(spark), f"file://{tmp_path}/set", byte_bpe)).collect()
    at = 0
    for r, ids in zip(sorted(rows), expected(byte_bpe), strict=True):
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a"), (5, "b"), (5, "b")]])
def test_empty_table_and_null_ids(spark, byte_bpe, tmp_path, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert pack_documents(df, byte_bpe).count() == len(rows)
    back = read_token_files(write_token_files(df, str(tmp_path / "set"), byte_bpe)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in back) == sorted((i or 0, 2 if t else 1) for i, t in rows)


def test_encoder_matches_library_on_real_tables(spark, base, byte_bpe):
    texts = [r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("text").collect()]
    import pyarrow as pa
    tokenizer = Tokenizer.from_file(byte_bpe)
    for lo, hi, ids, counts in TextEncoder(byte_bpe).encode(pa.array(texts)):
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts[lo:hi]]
