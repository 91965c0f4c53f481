"""The whole pipeline on a small table."""

import corpus_pipeline
from shelfwise.llm.near_duplicates import near_duplicates


def test_stages_keep_columns_and_take_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, kept = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, base).cache()
        assert kept.columns == columns
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert near_duplicates(kept).where("not kept").count() <= 2  # redaction may make texts alike
    assert kept.where("text rlike '@mail[0-9]+[.]example'").count() == 0
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_odd_tables(spark, base):
    rows = [(None, None, None, "s", None), (None, "a", "en", None, 1), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "b", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table, count in ((docs, 4), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, base)
        assert table.count() == count
        assert corpus_pipeline.pack(spark, table, base).count() == count
