"""Dashboard reports and corpus queries against their DuckDB SQL."""

import math

import pytest
from revsense.plans import message_jobs, model_jobs, publish_jobs
from tests.helpers import tables_dir

# (job, SQL that states its result)
ORACLE_CASES = [
    (message_jobs.product_last_updated, message_jobs.PRODUCT_LAST_UPDATED_SQL),
    (message_jobs.lookup_product_counts, message_jobs.LOOKUP_PRODUCT_COUNTS_SQL),
    (model_jobs.load_training_corpus, model_jobs.LOAD_TRAINING_CORPUS_SQL),
    (model_jobs.corpus_or_fallback, model_jobs.CORPUS_OR_FALLBACK_SQL),
    (model_jobs.build_fallback_corpus, model_jobs.BUILD_FALLBACK_CORPUS_SQL),
    (publish_jobs.clean_form_submissions, publish_jobs.CLEAN_FORM_SUBMISSIONS_SQL),
    (model_jobs.evaluate_auc, model_jobs.EVALUATE_AUC_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_job_equals_oracle(spark, duck, scale, job, sql):
    d = tables_dir(scale)
    df = job(spark, d)
    rel = duck(d).execute(sql)
    assert df.columns == [c[0] for c in rel.description]
    assert _bag(df.collect()) == _bag(rel.fetchall())
