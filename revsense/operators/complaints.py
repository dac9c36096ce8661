"""The words that mark a product's negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.operators.features import tokenize
from revsense.operators.ranking import top_k_per_group


def complaint_terms(history: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` terms whose share of its negative reviews exceeds their share of the others most.

    A term counts once per review, whatever its case. Only terms with an
    excess above 0 are listed; ties go to the smaller term. A null review has
    no terms. Terms are counted per (product, term) before they are ranked,
    and the ranking cuts a product's terms into buckets, so that no task holds
    all reviews or all terms of one product.
    """
    negative = (F.col("sentiment") == F.lit("negative")).cast("long")
    rows = history.select("product_id", negative.alias("neg"), F.coalesce("review", F.lit("")).alias("review"))
    terms = tokenize(rows, "review").select(
        "product_id", "neg", F.explode(F.array_distinct(F.filter("words", lambda w: w != F.lit("")))).alias("term")
    )
    used = terms.groupBy("product_id", "term").agg(
        F.sum("neg").alias("negative_reviews"), (F.count("*") - F.sum("neg")).alias("other_reviews")
    )
    totals = rows.groupBy("product_id").agg(F.sum("neg").alias("negatives"), (F.count("*") - F.sum("neg")).alias("others"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    excess = share("negative_reviews", "negatives") - F.coalesce(share("other_reviews", "others"), F.lit(0.0))
    counted = used.where(F.col("negative_reviews") > 0).join(totals, "product_id").withColumn("excess", excess)
    best = top_k_per_group(
        counted.where(F.col("excess") > 0), ["product_id"], [F.col("excess").desc(), F.col("term").asc()], k, "term", rank_col="position"
    )
    return best.select("product_id", "position", "term", "negative_reviews", "other_reviews", "excess")
