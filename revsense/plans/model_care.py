"""Jobs around a sentiment model in use: tune it, replace it, apply it again, explain it."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense import workspace
from revsense.operators import corpus as cp
from revsense.operators import features as ft
from revsense.operators import model as mdl
from revsense.operators import stats
from revsense.operators.history import sentiment_label
from revsense.plans.model_jobs import labelled_split, load_training_corpus, model_root, saved_model
from revsense.plans.store import write_snapshot
from revsense.sources import read_table

# Candidates for the regularisation of the classifier, and the number of folds that compare them.
REG_PARAMS = (0.001, 0.01, 0.1)
FOLDS = 3
FOLD_SEED = 43


def fold_of(text: F.Column, folds: int = FOLDS) -> F.Column:
    """The fold of a text, the same for equal texts at every run."""
    return F.pmod(F.xxhash64(F.lit(FOLD_SEED), text), F.lit(folds)).cast("int")


def _has_both(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() == 2


def cross_validate(corpus: DataFrame, reg_params: tuple[float, ...] = REG_PARAMS, folds: int = FOLDS) -> dict[float, float | None]:
    """Mean area under the ROC curve of each candidate over the folds of ``corpus`` (label, text).

    For each fold, the feature stages are fitted on the other folds only, once
    for all candidates. Folds that hold one label, or leave one label to learn
    from, are left out; without any other fold the mean is None.
    """
    corpus = corpus.withColumn("fold", fold_of(F.col("text"), folds)).persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[float, list[float]] = {reg: [] for reg in reg_params}
    try:
        for fold in range(folds):
            train, test = corpus.where(F.col("fold") != fold), corpus.where(F.col("fold") == fold)
            if not (_has_both(train) and _has_both(test)):
                continue
            stages = Pipeline(stages=mdl.feature_stages()).fit(train)
            vectors = [stages.transform(x).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK) for x in (train, test)]
            for reg in reg_params:
                fitted = mdl.classifier(reg_param=reg).fit(vectors[0])
                found[reg].append(mdl.area_under_roc(fitted.transform(vectors[1])))
            for held in vectors:
                held.unpersist()
    finally:
        corpus.unpersist()
    return {reg: sum(x) / len(x) if x else None for reg, x in found.items()}


def tune_sentiment_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Choose the regularisation by cross-validation, then fit on the whole corpus with it and save that model.

    One row per candidate: reg_param, n_rows, auc and whether it was chosen
    (the highest auc, the smallest value on a tie). A corpus without rows
    saves no model.
    """
    corpus = load_training_corpus(spark, tables_dir).where(cp.binary_labels())
    n_rows = corpus.count()
    auc = cross_validate(corpus)
    best = max(sorted(auc), key=lambda reg: -1.0 if auc[reg] is None else auc[reg])
    if n_rows:
        mdl.save(mdl.fit(corpus, reg_param=best), root or model_root(spark, tables_dir, "sentiment-tuned"))
    rows = [(reg, n_rows, auc[reg], reg == best) for reg in sorted(auc)]
    return spark.createDataFrame(rows, "reg_param double, n_rows long, auc double, chosen boolean")


def replace_model_if_better(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fit a new model on the train side and save it only if it beats the saved one on the test side.

    One row per model compared: model ('saved' or 'new'), n_test, auc (None if
    the test side holds one label) and in_use. Without a saved model the new
    one is saved. Models are saved as whole versions, so a job that fails
    leaves the saved one as it was.
    """
    root = root or model_root(spark, tables_dir)
    split = labelled_split(spark, tables_dir)[0].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test = split.where(~F.col("is_train"))
        n_test = test.count()
        models = {"new": mdl.fit(split.where("is_train"))}
        if mdl.latest_version(root) is not None:
            models["saved"] = mdl.load(root)
        both = _has_both(test)
        auc = {name: mdl.area_under_roc(model.transform(test)) if both else None for name, model in models.items()}
    finally:
        split.unpersist()
    better = "saved" not in auc or (both and auc["new"] > auc["saved"])
    if better:
        mdl.save(models["new"], root)
    rows = [(name, n_test, auc[name], (name == "new") == better) for name in auc]
    return spark.createDataFrame(rows, "model string, n_test long, auc double, in_use boolean")


def rescore_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole stored history with the saved model and write it as a new version.

    Columns: the stored ones, with ``old_sentiment`` as it was before. The
    counters per product of the new sentiments are written beside it, from
    the stored rows; the given tables stay as they are.
    """
    model = saved_model(spark, tables_dir)
    folder = workspace.new_folder(spark, "rescored-history")
    history = read_table(spark, tables_dir, "review_history").withColumnRenamed("sentiment", "old_sentiment")
    scored = mdl.predict(model, history.withColumn("text", F.coalesce("review", F.lit(""))), "text")
    columns = ["id", "product_id", "review", "timestamp", "old_sentiment"]
    scored = scored.select(*columns, sentiment_label(F.col("prediction")).alias("sentiment"))
    stored = write_snapshot(scored, os.path.join(folder, "review_history"))
    counted = stored.withColumn("is_neg", (F.col("sentiment") == F.lit("negative")).cast("int"))
    write_snapshot(stats.product_counts(counted), os.path.join(folder, "product_counts"))
    return stored


def word_weights(model: PipelineModel, words: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``weight`` to a table of words: what one occurrence adds to the log-odds for positive.

    Words of one bucket share its weight; stop words have none. The model's
    weights are one number per bucket, so they are joined as a small table.
    """
    idf, classifier = model.stages[-2], model.stages[-1]
    added = idf.idf.toArray() * classifier.coefficients.toArray()
    weights = words.sparkSession.createDataFrame([(i, float(x)) for i, x in enumerate(added)], "bucket int, added double")
    single = words.withColumn("words", F.array("word"))
    hashed = ft.hashing_tf(len(added), "words", "_tf").transform(ft.remove_stop_words(single))
    buckets = hashed.select(*words.columns, F.unwrap_udt("_tf")["indices"][0].alias("bucket"), (F.size("filtered") == 0).alias("stop"))
    weighted = buckets.join(F.broadcast(weights), "bucket")
    return weighted.select(*words.columns, "bucket", F.when(F.col("stop"), 0.0).otherwise(F.col("added")).alias("weight"))


def explain_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the training corpus with the reviews that hold it and its weight in the saved model."""
    model = saved_model(spark, tables_dir)
    corpus = ft.tokenize(labelled_split(spark, tables_dir)[0].select("text"), "text")
    words = corpus.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("reviews"))
    return word_weights(model, words).select("word", "bucket", "reviews", "weight")
