"""The stages on a small table with odd rows; every text is made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, personal string, contamination string, row string, kept string"


def words(n, seed):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(10 ** 6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = words(12, 9)
    texts = [(1, " ".join(words(50, 1))), (1, " ".join(words(50, 1))), (None, " ".join(words(50, 1))), (2, None), (3, ""), (4, "single"),
             (1, " ".join(words(50, 2))), (None, " ".join(words(50, 3))), (5, " ".join([*words(50, 4), *item])),
             (6, "write to me@example.org " + " ".join(words(50, 5)))]
    docs = spark.createDataFrame([(i, t, len(t or ""), "p", "c", "r", None) for i, t in texts], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", " ".join(item)), ("b", "single")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(7)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_clean_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, tables), name)
        assert docs.columns == before.columns
    rows = docs.collect()
    assert {(r.personal, r.contamination, r.row, r.kept) for r in rows} == {("p", "c", "r", None)}
    assert len(rows) == 7 and sum(r.text == " ".join(words(50, 1)) for r in rows) == 1
    assert {r.text for r in rows} >= {None, "", "single", " ".join(words(50, 2)), " ".join(words(50, 3))}
    assert any(r.text and r.text.startswith("write to [EMAIL] ") and r.n_chars == len(r.text) for r in rows)


def test_stages_take_an_empty_table(spark, tables):
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, tables).count() == 0


def test_texts_stay_in_place_when_few_copies_go(spark, tables):
    """The copies' row numbers are sent to the documents, not all texts to the numbers."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
