import pytest
from rows import odd_rows, prose, table

from sintonia.llm import jobs, shards


@pytest.mark.parametrize("limit", [300, 5_000, 10**9])
def test_shards_fit_and_only_split_when_they_must(spark, limit):
    rows = [(i, prose(i, 1 + i * 7 % 40), *[None] * 6) for i in range(1500)]
    got = shards.assign(table(spark, rows), limit).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1500))
    size = {}
    for r in got:
        size.setdefault(r["shard"], []).append(r)
    for name, members in size.items():
        total = sum(r["bytes"] for r in members)
        assert {(r["shard_bytes"], r["shard_docs"]) for r in members} == {(total, len(members))}
        assert total <= limit or len(members) == 1
        assert name == "all" or sum(r["bytes"] for r in got if r["shard"].startswith(name[:-1]) or name[:-1] == "") > limit


def test_odd_rows_and_files(spark, tmp_path):
    assert shards.assign(table(spark)).count() == len(odd_rows())
    assert shards.assign(table(spark, [])).count() == 0
    shards.write(table(spark), str(tmp_path / "out"), 50_000)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == len(odd_rows())
    assert set(back.columns) == {*table(spark).columns, "shard"}


def test_shards_of_different_depth_stay_apart_when_read_back(spark, tmp_path):
    docs = table(spark, [(i, prose(i, 1 + i * 7 % 40), *[None] * 6) for i in range(1500)])
    want = {(r["doc_id"], r["shard"], r["shard_bytes"], r["shard_docs"]) for r in shards.assign(docs, 5_000).collect()}
    assert len({len(name) for _, name, *_ in want}) > 1
    shards.write(docs, str(tmp_path / "out"), 5_000)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r["doc_id"], r["shard"], r["shard_bytes"], r["shard_docs"]) for r in shards.contents(back).collect()} == want


def test_the_job_moves_documents_to_shards(spark, tmp_path):
    table(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.document_shards(spark, str(tmp_path))
    assert got.count() == len(odd_rows()) and "/shard=all/" in got.inputFiles()[0]
