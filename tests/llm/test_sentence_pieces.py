"""Sentence pieces against the sentencepiece library."""

import random

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents


def odd_texts():
    """Texts made up for the test from parts that merge in many ways."""
    rng = random.Random(5)
    parts = [" ", "  ", "   ", "\n", "\t", "▁", "a", "e", "the", "The", "ing", "tion", "ss", "sss", "é", "ß", "日本",
             "𝟘", "1", "22", ".", "...", "'s", "(", ");", "==", "<s>", "<unk>", "<0x41>", "\u0000", "ﬁ", " "]
    return ["", " ", " " * 100, "a" * 500, "=" * 333, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000))]


def test_same_ids_and_text_as_the_library(spark, base, piece_bpe):
    library = SentencePieceProcessor(model_file=piece_bpe)
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("text").collect()]
    codec = PieceCodec(piece_bpe)
    for lo, hi, ids, counts in codec.encode(pa.array(texts)):
        at = 0
        for text, count, decoded in zip(texts[lo:hi], counts.tolist(), codec.decode(ids, counts), strict=True):
            expected = library.encode(text)
            assert ids[at:at + count].tolist() == expected, text[:200]
            assert decoded == library.decode(expected)
            at += count


def test_documents_round_trip(spark, piece_bpe):
    rows = [(1, "a b\n c", "x"), (2, None, "x"), (2, "", "x"), (None, "  ü 日", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = decode_documents(encode_documents(docs, piece_bpe), piece_bpe)
    assert sorted((r.doc_id or 0, r.text) for r in back.collect()) == sorted((r[0] or 0, r[1] or "") for r in rows)
    long = spark.createDataFrame([(i, "a b " * n) for i, n in enumerate([1, 200_000, 0, 3, 150_000, 150_000])], "doc_id long, text string")
    back = decode_documents(encode_documents(long.coalesce(1), piece_bpe), piece_bpe)
    assert sorted(map(tuple, back.select("doc_id", "text").collect())) == sorted(map(tuple, long.collect()))
    assert decode_documents(encode_documents(docs.limit(0), piece_bpe), piece_bpe).count() == 0
