import os

import pytest

from corpus_pipeline import STAGES, remove_shared_lines, run


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    mixed = run(spark, root)
    assert mixed.columns == documents.columns
    assert 0 < mixed.count() <= 2 * documents.count()
    for _, stage in STAGES:
        assert stage(spark, documents.limit(0), root).count() == 0


def test_copies_without_words_left_are_dropped(spark):
    # Made-up texts: three copies, one text that keeps a line, and blank ones.
    copy = "a line that several documents share\n\n \t"
    rows = [(1, copy), (2, copy), (3, copy), (4, f"{copy}\nown"), (5, copy), (6, ""), (7, None), (8, " \n")]
    got = remove_shared_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(row.doc_id for row in got) == [4, 5, 6, 7, 8]
