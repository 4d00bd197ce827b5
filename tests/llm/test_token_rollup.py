import pytest

from fleetbeat.llm.queries import token_totals
from fleetbeat.llm.token_rollup import STORED, changes, commit, count_tokens, rank_file, stored, totals

COUNTS = "source string, lang string, tokenizer string, tokens long"


@pytest.fixture()
def folder(tmp_path):
    return f"{tmp_path}/rollup"


def as_dict(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_inserts_revisions_and_deletes_add_up(spark, folder):
    build = lambda rows: spark.createDataFrame(rows, COUNTS)
    assert as_dict(totals(spark, folder)) == {}
    commit(changes(None, build([("a", "en", "v1", 10), ("a", "en", "v1", 5), ("b", None, "v1", 7)])), folder, "1")
    revised = changes(build([("a", "en", "v1", 10), ("b", None, "v1", 7)]), build([("a", "en", "v1", 12)]))
    commit(revised, folder, "2")
    expected = {("a", "en", "v1"): (2, 17)}
    assert as_dict(totals(spark, folder)) == expected
    commit(revised, folder, "2")  # sent again after a lost reply
    assert as_dict(totals(spark, folder)) == expected
    commit(changes(None, build([("a", "en", "v2", 9)])), folder, "3")
    assert as_dict(totals(spark, folder)) == expected | {("a", "en", "v2"): (1, 9)}


def test_two_writers_of_one_batch_count_once(spark, folder):
    changed = changes(None, spark.createDataFrame([("a", "en", "v1", 10)], COUNTS))
    commit(changed, f"{folder}-other", "1")
    commit(changed, folder, "1")
    for part in ("changes", "finished"):
        spark.read.parquet(f"{folder}-other/{part}").write.mode("append").parquet(f"{folder}/{part}")
    assert as_dict(totals(spark, folder)) == {("a", "en", "v1"): (1, 10)}


def test_a_commit_that_broke_off_half_way_is_repeated(spark, folder):
    build = lambda rows: changes(None, spark.createDataFrame(rows, COUNTS))
    commit(build([("a", "en", "v1", 10)]), f"{folder}-half", "1")  # its driver died before the batch was finished
    spark.read.parquet(f"{folder}-half/changes").write.parquet(f"{folder}/changes")
    assert as_dict(totals(spark, folder)) == {}
    commit(build([("a", "en", "v1", 10), ("b", "en", "v1", 5)]), folder, "1")
    assert as_dict(totals(spark, folder)) == {("a", "en", "v1"): (1, 10), ("b", "en", "v1"): (1, 5)}


def test_totals_of_a_table_that_came_in_batches(spark, documents, odd_documents, tmp_path, folder, monkeypatch):
    docs = documents([f"text number {i} " * i for i in range(60)], ["web", "books", "code"] * 20)
    docs = docs.unionByName(odd_documents.select(docs.columns))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr("fleetbeat.llm.queries.scratch_path", lambda *_: folder)
    assert as_dict(token_totals(spark, str(tmp_path))) == as_dict(changes(None, count_tokens(docs, rank_file())))
    rows = stored(spark, f"{folder}/changes", STORED).collect()
    assert {r.batch for r in rows if r.documents < 0} == {"deletes"} and len({r.batch for r in rows}) == 5
    assert len({r.attempt for r in rows}) == 5


def test_tokens_of_whole_texts(odd_documents, documents):
    path = rank_file()
    counted = count_tokens(odd_documents, path)
    assert counted.count() == odd_documents.count()
    size = lambda n: count_tokens(documents(["some words, twice. " * n]), path).first().tokens
    assert size(9000) - size(8000) == 1000 * (size(2) - size(1)) > 3000
