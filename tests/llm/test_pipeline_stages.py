"""Every stage of the corpus pipeline on odd rows, made up for the test, and the digests of the corpus jobs."""

import os
import random
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from revsense.llm import jobs

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "su") for b in ("ra", "ti", "no", "pe", "du")]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and junk texts of two sources and none, copies, odd texts, repeated rows and clashing columns."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, _text(rng, 60), ["a", "b", None][i % 3]) for i in range(90)]
    docs += [(100 + i, _text(rng, 60).replace(" ", "%%% "), "a") for i in range(60)]
    docs += [(200, docs[3][1], "b"), (201, None, "a"), (202, "", None), (203, " \n", "b"), (204, _text(rng, 20_000), "b")]
    docs += [docs[5], docs[5]]
    item = _text(rng, 12)
    docs += [(205, f"{_text(rng, 30)} {item} {_text(rng, 30)}", "a")]
    rows = [(*d, 0.5, 7, 1, "x") for d in docs]
    schema = "doc_id long, text string, source string, score double, times int, copy int, `a.b` string"
    labels = [(i, int(i < 100), 0) for i in range(160) if i < 90 or i >= 100]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def _ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_odd_rows(spark, corpus, stage):
    folder, docs = corpus
    given = jobs.read(spark, folder, "documents")
    found = stage(spark, given, folder)
    assert found.columns == given.columns and found.where("score != 0.5 or times != 7 or copy != 1 or `a.b` != 'x'").isEmpty()
    assert stage(spark, given.limit(0), folder).count() == 0
    left, every = _ids(found), Counter(i for i, *_ in docs)
    if stage is corpus_pipeline.keep_good:
        assert not any(100 <= i < 160 for i in left) and all(left[i] == every[i] for i in range(90))
    elif stage is corpus_pipeline.drop_near_duplicates:
        assert every - left == {200: 1}
    elif stage is corpus_pipeline.drop_contaminated:
        assert every - left == {205: 1}
    else:
        assert max(left[i] for i in range(90) if i != 5) == 2 and set(left) <= set(every)


def test_large_id_tables_are_joined_by_a_shuffle(spark, corpus, monkeypatch):
    folder, docs = corpus
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(corpus_pipeline.contamination, "BROADCAST_IDS", 0)
    left = _ids(corpus_pipeline.drop_contaminated(spark, jobs.read(spark, folder, "documents"), folder))
    assert Counter(i for i, *_ in docs) - left == {205: 1}


def test_pipeline_ends_in_token_ids(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[0]).collect()
    assert found and {r["doc_id"] for r in found} <= {i for i, *_ in corpus[1]} - {200, 205}
    assert all(r["tokens"][-1] == 0 and len(r["tokens"]) == r["n_tokens"] for r in found)


def test_jobs_give_digests_of_every_document(spark, corpus):
    folder, docs = corpus
    every = Counter(i for i, *_ in docs)
    for job, fold in ((jobs.quality_scores, (4, 2)), (jobs.toxicity_scores, (5, 0))):
        rows = job(spark, folder).collect()
        assert Counter(r["doc_id"] for r in rows) == every
        assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % fold[0] == fold[1]) for r in rows)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sums = {}
    for i, text, _ in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        sums[i] = (len(ids), crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
    rows = jobs.token_spans(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == every and all((r["n_tokens"], r["ids_crc32"]) == sums[r["doc_id"]] for r in rows)
    kept = {r["doc_id"]: r["kept"] for r in jobs.rule_verdicts(spark, folder).collect()}
    assert all(kept[i] for i in range(90)) and not any(kept[i] for i in (*range(100, 160), 201, 202, 203))
    assert jobs.filter_interactions(spark, folder).count() == 3 * 600
    assert jobs.ranked_documents(spark, folder).where("item_id = 1").count() == 50
