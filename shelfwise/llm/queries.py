"""The operators applied to whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import table_path
from . import alignment, decontamination, fill_in_middle, fingerprints, near_duplicates, near_vectors, packing, sentence_pieces, token_files, toxicity, urls
from . import personal_data as personal_data_operator


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; one row a piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token-id files and read back; one row a document, with a checksum of its ids."""
    manifest = token_files.write_token_files(_table(spark, base, "documents"), work_path(spark, "token-files"),
                                             tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens",
                                                         F.crc32("ids").alias("ids_crc32"))


def sentence_piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """All documents encoded to sentence pieces and decoded again; digests of the ids and of the decoded text."""
    path = tokenizer_path("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(_table(spark, base, "documents"), path)
    return sentence_pieces.decode_documents(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents grouped by word-shingle similarity of 0.75 or more."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"))


def _held_out() -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, base: str) -> toxicity.ToxicityModel:
    """Classifiers trained on texts and labels outside the held-out quarter."""
    return toxicity.train(*(_table(spark, base, name).where(~_held_out()) for name in ("documents", "labels")))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document; from ``toxicity.REJECT`` on it is predicted toxic."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return toxicity.score_documents(docs, toxicity_model(spark, base)).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


#: Hosts and paths decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page allowed or blocked by its url: by a rule, or by trees trained on the urls that rules decide."""
    return urls.judge(_table(spark, base, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to a half-edited copy and to the next document."""
    found = fingerprints.compare_with_edited(_table(spark, base, "documents"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"), fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.containment(own, edited).alias("near_edited"),
        fingerprints.containment(own, F.col("next_fingerprint")).alias("near_next"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in all documents: counts of each checked kind, and all spans as ``kind:start:end``."""
    found = personal_data_operator.find_personal_data(_table(spark, base, "documents"))

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data_operator.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings linked by a cosine of 0.9 or more."""
    return near_vectors.near_vectors(_table(spark, base, "embeddings"))


def fill_in_middle_digests(spark: SparkSession, base: str) -> DataFrame:
    """All documents rearranged to fill in their middle; digests of the outputs and of the texts rebuilt from them."""
    made = fill_in_middle.fill_in_middle(_table(spark, base, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """All documents' tokens by a byte-level BPE and a SentencePiece model, aligned; one row a document, with a digest of its groups."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    encoded = alignment.encode_documents(_table(spark, base, "documents"), *paths)
    support = alignment.link_support(encoded, alignment.pair_counts(encoded, *paths), *paths)
    groups = alignment.aligned_groups(encoded, *paths).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return groups.join(support.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}), same).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and a digest of the items' ids."""
    found = decontamination.benchmark_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
