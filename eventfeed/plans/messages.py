"""Message-level jobs over the archived queue records.

Each job reads the archive under ``tables_dir``, treats every (topic, partition,
offset) as one record read once, and applies one narrow operator. Archive copies
are removed where it is cheapest:

* jobs that return whole payloads drop copies right after their routing filter
  (:func:`eventfeed.sources.archive.read_unique_records`);
* jobs that return compact parsed rows de-duplicate those rows, keyed by record
  id, after the narrow operator has filtered and projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.operators import events as E
from eventfeed.operators import parsing as P
from eventfeed.operators.rejects import REJECT_COLUMNS, fail_on_rejects, message_rejects, write_rejects
from eventfeed.sources.archive import RECORD_KEY, distinct_records, messages, read_topic_records, read_unique_records
from eventfeed.streaming.workspace import new_run_dir


# Reference SQL (DuckDB) for the routed message views, over the raw tables.

MESSAGE_VALUES_SQL = """
SELECT decode(value) AS value FROM (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records)
"""

APP_LOG_MESSAGES_SQL = """
SELECT m AS value FROM (SELECT DISTINCT topic, "partition", "offset", decode(value) AS m FROM topic_records)
WHERE contains(m, 'request_body')
"""

CHANGE_MESSAGES_SQL = """
SELECT m AS value FROM (SELECT DISTINCT topic, "partition", "offset", decode(value) AS m FROM topic_records)
WHERE contains(m, '__action')
"""

INSERT_MESSAGES_SQL = """
SELECT m AS value FROM (SELECT DISTINCT topic, "partition", "offset", decode(value) AS m FROM topic_records)
WHERE contains(m, '__action') AND contains(upper(m), 'INSERT')
"""


def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, message`` for every archived row (copies included)."""
    return messages(read_topic_records(spark, tables_dir))


def unique_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, message`` once per archived record."""
    return messages(read_unique_records(spark, tables_dir))


def message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of each record (null for tombstones), key and metadata dropped."""
    return unique_messages(spark, tables_dir).select(F.col("message").alias("value"))


def app_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages containing ``request_body``, unchanged."""
    msgs = P.route_app_logs(unique_messages(spark, tables_dir))
    return msgs.select(F.col("message").alias("value"))


def change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages containing ``__action``, unchanged."""
    msgs = P.route_changes(unique_messages(spark, tables_dir))
    return msgs.select(F.col("message").alias("value"))


def insert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records with ``INSERT`` in their upper-cased text, unchanged."""
    msgs = P.insert_changes(unique_messages(spark, tables_dir))
    return msgs.select(F.col("message").alias("value"))


def _ids(df: DataFrame) -> DataFrame:
    return df.drop("timestamp")


def request_body_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, request_body`` of every parsable app log."""
    return distinct_records(P.request_bodies(_ids(archive_messages(spark, tables_dir))))


def change_row_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, user_id, post_id, create_at`` of insert-like changes."""
    return distinct_records(P.change_rows(_ids(archive_messages(spark, tables_dir))))


def apply_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply rows of the feed, one per insert-like change record."""
    return E.apply_events(change_row_table(spark, tables_dir)).select(*E.FEED_COLUMNS)


def app_event_table(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Six-field app events with their record id."""
    return distinct_records(E.app_events(_ids(archive_messages(spark, tables_dir)), tz))


def click_event_table(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Click rows of the feed, one per app log, whatever the action type."""
    return E.click_events(app_event_table(spark, tables_dir, tz)).select(*E.FEED_COLUMNS)


def index_page_clicks(spark: SparkSession, tables_dir: str, page: str = E.INDEX_PAGE,
                      tz: str = "UTC") -> DataFrame:
    """App events that are real clicks on a post from ``page``."""
    events = E.app_events(_ids(archive_messages(spark, tables_dir)), tz)
    return distinct_records(E.page_clicks(events, page))


def nested_param_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, key, sub_key, value`` rows of every request body."""
    return P.nested_params(request_body_table(spark, tables_dir))


def flat_param_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, key, value`` rows of every request body."""
    return P.flat_params(request_body_table(spark, tables_dir))


def param_column_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``device_token``, ``dmuser`` and ``time`` of every app log."""
    return distinct_records(P.param_columns(P.request_bodies(_ids(archive_messages(spark, tables_dir)))))


def nested_param_column_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page``, ``post_id`` and ``atype`` of every app log."""
    return distinct_records(P.nested_param_columns(P.request_bodies(_ids(archive_messages(spark, tables_dir)))))


def epoch_time_table(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Raw ``time`` parameter and its epoch-second text for every app log."""
    return distinct_records(P.epoch_times(P.request_bodies(_ids(archive_messages(spark, tables_dir))), tz))


def rejected_messages(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Routed messages that cannot be parsed, per branch, with the reason, written apart from the feed.

    With ``fail``, the job stops instead when there are any.
    """
    rejects = message_rejects(messages(read_topic_records(spark, tables_dir)).drop("timestamp")).select(*RECORD_KEY, *REJECT_COLUMNS)
    if fail:
        fail_on_rejects(rejects)
    path = f"{new_run_dir(spark, 'message_rejects')}/rejects"
    write_rejects(distinct_records(rejects, ("branch",)), path)
    return spark.read.parquet(path)
