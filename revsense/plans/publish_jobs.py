"""Jobs that publish reviews to the topic: form input, history replay, re-keying.

Without a broker the messages go to a topic archive under the work root
(Parquet with the columns of a topic reader); the
returned DataFrame is read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsense.operators import messages as msg
from revsense.operators import publish as pub
from revsense import workspace
from revsense.sources import read_table, read_topic_archive, table_path


def _publish_and_read(spark: SparkSession, messages: DataFrame, kind: str, id_cols: list[str]) -> DataFrame:
    folder = workspace.new_folder(spark, kind)
    pub.publish(messages, archive_path=folder)
    return spark.read.parquet(folder).select(*[f"source.{c}" for c in id_cols], "key", "value")


def clean_form_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form reviews stripped of surrounding white space, blank ones dropped."""
    return pub.clean_form_submissions(read_table(spark, tables_dir, "form_submissions"))


def submit_form_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every non-blank form review as a JSON message keyed by product."""
    messages = pub.form_messages(read_table(spark, tables_dir, "form_submissions"))
    return _publish_and_read(spark, messages, "topic-form", ["submission_id"])


def republish_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored history onto the topic, each product's reviews in id order."""
    messages = pub.history_messages(read_table(spark, tables_dir, "review_history"))
    return _publish_and_read(spark, messages, "topic-replay", ["id"])


def rekey_review_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-publish the valid archived messages keyed by product, in arrival order per product."""
    decoded = msg.decode_review_messages(read_topic_archive(spark, table_path(tables_dir, "review_messages")))
    return _publish_and_read(spark, pub.rekeyed_messages(decoded), "topic-rekeyed", ["partition", "offset"])



# DuckDB SQL over the stored tables that states what the form cleaning
# returns: Python's str.strip() white space, blank reviews dropped.

CLEAN_FORM_SUBMISSIONS_SQL = """
SELECT submission_id, product_id, r AS review, submitted_at FROM (
  SELECT *, trim(review, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                 || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                 || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
                 || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS r
  FROM form_submissions
) WHERE length(r) > 0
"""
