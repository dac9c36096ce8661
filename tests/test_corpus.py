"""Corpus preparation: labels, CSV reading, caps, balanced samples and the split."""

from pyspark.sql import functions as F

from revsense.operators import corpus as cp
from revsense.plans import model_jobs
from revsense.sources.corpus import read_training_corpus


def test_csv_reads_by_position_with_doubled_quotes(spark, tmp_path):
    # Made-up corpus lines: a field with doubled quotes and a comma, an empty text.
    path = tmp_path / "train.csv"
    path.write_text('"2","t","he said ""fine"", then left"\n"1","t",""\n"1","x","multi\nline"\n', encoding="utf-8")
    df = cp.training_rows(read_training_corpus(spark, str(path), fmt="csv", multi_line=True))
    got = sorted((r.label, r.text) for r in df.collect())
    assert got == [(0.0, "multi\nline"), (1.0, 'he said "fine", then left')]


def test_cap_is_repeatable_and_whole(spark, sf001):
    rows = model_jobs.load_training_corpus(spark, sf001)
    a = cp.cap_rows(rows, 500).collect()
    b = cp.cap_rows(rows.repartition(7), 500).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
    assert len(a) == 500
    assert len(cp.cap_rows(rows, 10**6).collect()) == rows.count()


def test_balanced_sample(spark, sf001):
    rows = model_jobs.load_training_corpus(spark, sf001)
    out = cp.balanced_sample(rows, n=400)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0.0: 200, 1.0: 200}
    again = cp.balanced_sample(rows.repartition(5), n=400)
    assert sorted(out.collect(), key=repr) == sorted(again.collect(), key=repr)
    full = model_jobs.balanced_training_sample(spark, sf001)
    k = min(rows.where("label = 0.0").count(), rows.where("label = 1.0").count())
    assert full.count() == 2 * k
    # No row is used more often than it occurs.
    used = full.groupBy("label", "text").count().withColumnRenamed("count", "u")
    have = rows.groupBy("label", "text").count()
    assert used.join(have, ["label", "text"]).where(F.col("u") > F.col("count")).count() == 0


def test_split_keeps_equal_texts_together(spark, sf001):
    split = model_jobs.split_training_corpus(spark, sf001)
    sides = split.groupBy("text").agg(F.countDistinct("is_train").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = split.where("is_train").count() / split.count()
    assert 0.7 < share < 0.9
    again = cp.split_corpus(model_jobs.load_training_corpus(spark, sf001).repartition(3))
    assert sorted(split.collect(), key=repr) == sorted(again.collect(), key=repr)


def test_split_share_on_many_texts(spark):
    df = spark.range(20000).select(F.lit(1.0).alias("label"), F.concat(F.lit("t"), F.col("id").cast("string")).alias("text"))
    share = cp.split_corpus(df).where("is_train").count() / 20000
    assert 0.78 <= share <= 0.82


def test_fallback_used_only_when_corpus_empty(spark, sf001):
    examples = spark.read.parquet(f"{sf001}/fallback_examples.parquet")
    empty = spark.createDataFrame([], "label double, text string")
    out = cp.corpus_or_fallback(empty, examples)
    assert out.count() == 200 * examples.count()
    assert {r.source for r in out.select("source").distinct().collect()} == {"fallback"}
    fb = cp.build_fallback_corpus(examples)
    assert fb.select("text", "copy").distinct().count() == fb.count() == 6000


def test_split_sizes_and_random_option(spark, sf001):
    rows = model_jobs.load_training_corpus(spark, sf001)
    sizes = cp.split_sizes(cp.split_corpus(rows)).first()
    assert sizes.n_train + sizes.n_test == sizes.n_rows == rows.count()
    rnd = cp.split_corpus(rows, method="random")
    assert rnd.count() == rows.count()
    assert 0.7 < rnd.where("is_train").count() / rows.count() < 0.9


def test_cap_equals_plain_top_n(spark):
    # Made-up corpus with many exact copies, a NULL label and an empty text.
    data = [(float(i % 2), f"text {i % 97}") for i in range(3000)] + [(None, "no label"), (1.0, "")]
    rows = spark.createDataFrame(data, "label double, text string").repartition(9)
    h = cp.content_hash(cp.DEFAULT_SEED, "label", "text")
    for n in (0, 1, 7, 150, 2999, 3002, 5000):
        want = sorted(rows.orderBy(h, "text", "label").limit(n).collect(), key=repr)
        for merge_limit in (0, 10**9):  # the cutoff route and the plain top-n
            got = cp.cap_rows(rows, n, merge_limit=merge_limit).collect()
            assert sorted(got, key=repr) == want, (n, merge_limit)
    assert cp.cap_rows(rows.limit(0), 10).count() == 0


def test_hash_cutoff_keeps_about_twice_n(spark):
    from revsense.operators.ranking import cutoff_keeping, lowest_hash_cutoffs

    rows = spark.range(200_000).select(F.xxhash64("id").alias("h"))
    counts = lowest_hash_cutoffs(rows, F.col("h"))[None]
    assert counts[-1] == 200_000 and counts == sorted(counts)
    t = cutoff_keeping(counts, 1000)
    kept = rows.where(F.col("h") <= t).count()
    assert 1000 <= kept <= 4000
