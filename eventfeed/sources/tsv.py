"""Tab-separated app event lines: export, load and validation.

An exported line is the six app-event fields (uuid, user_id, time, page,
post_id, atype), each followed by one tab, unescaped. A tab inside a value is
therefore not protected: such a line has more than six tabs and loads shifted.
The loader splits at every tab like Java's ``split`` (trailing empty pieces
dropped, an empty line is one empty piece) and takes pieces by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.params import java_split
from eventfeed.operators.events import APP_EVENT_COLUMNS
from eventfeed.plans.messages import app_event_table
from eventfeed.sources.archive import read_table, with_min_partitions
from eventfeed.streaming.workspace import checkpointed, new_run_dir

TAB = "\t"

# Reference SQL (DuckDB) for the validation report, over the raw table.
TSV_LINE_CHECK_SQL = """
WITH l AS (SELECT CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS line FROM app_event_tsv),
s AS (SELECT line, length(line) - length(replace(line, chr(9), '')) AS tabs FROM l)
SELECT CASE WHEN line = '' THEN 'empty' WHEN tabs < 6 THEN 'short' WHEN tabs > 6 THEN 'long'
            WHEN suffix(line, chr(9)) THEN 'ok' ELSE 'unterminated' END AS status,
       count(*) AS lines
FROM s GROUP BY 1
"""

APP_EVENTS_FROM_TSV_SQL = """
WITH t AS (SELECT value, rtrim(value, chr(9)) AS core FROM app_event_tsv),
p AS (SELECT CASE WHEN value = '' THEN [''] WHEN core = '' THEN []::VARCHAR[]
                  ELSE string_split(core, chr(9)) END AS pieces FROM t)
SELECT pieces[1] AS uuid, pieces[2] AS user_id, pieces[3] AS "time", pieces[4] AS page,
       pieces[5] AS post_id, pieces[6] AS atype
FROM p
"""


def app_events_to_tsv(events: DataFrame) -> DataFrame:
    """One ``value`` line per app event: six fields, each followed by a tab."""
    fields = [F.concat(F.coalesce(F.col(c), F.lit("-")), F.lit(TAB)) for c in APP_EVENT_COLUMNS]
    return events.select(F.concat(*fields).alias("value"))


def write_tsv(lines: DataFrame, folder: str) -> None:
    """Write exported lines as text files under a new ``folder``."""
    lines.select("value").write.mode("errorifexists").option("lineSep", "\n").text(folder)


def app_events_from_tsv(lines: DataFrame) -> DataFrame:
    """Six columns by position from exported lines; missing pieces are null.

    Nothing is trimmed: a trailing carriage return stays in its piece and a tab
    inside a value shifts the later fields.
    """
    pieces = java_split(F.col("value"), TAB)
    return lines.select(*(F.get(pieces, i).alias(c) for i, c in enumerate(APP_EVENT_COLUMNS)))


def tsv_status(value):
    """``empty``, ``ok``, ``short``, ``long`` or ``unterminated`` for one exported line."""
    line = F.regexp_replace(value, "\r\\z", "")
    tabs = F.length(line) - F.length(F.replace(line, F.lit(TAB), F.lit("")))
    return (F.when(line == "", "empty")
            .when(tabs < 6, "short")
            .when(tabs > 6, "long")
            .when(line.endswith(TAB), "ok")
            .otherwise("unterminated"))


def tsv_line_status(lines: DataFrame) -> DataFrame:
    return lines.withColumn("status", tsv_status(F.col("value")))


def quarantine_bad_lines(lines: DataFrame, folder: str) -> None:
    """Store lines whose status is not ``ok`` (with the status) under a new ``folder``."""
    bad = tsv_line_status(lines).filter(F.col("status") != "ok")
    bad.select("status", "value").write.mode("errorifexists").parquet(folder)


# Table-level jobs


def exported_app_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived app log exported to text files, as a tab-terminated six-field line. Returns the lines."""
    lines = checkpointed(app_events_to_tsv(app_event_table(spark, tables_dir)))
    write_tsv(lines, f"{new_run_dir(spark, 'app_events_to_tsv')}/lines")
    return lines


def loaded_app_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported app event table loaded back into six columns."""
    return app_events_from_tsv(with_min_partitions(read_table(spark, tables_dir, "app_event_tsv")))


def tsv_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many exported lines are ok, empty, short, long or unterminated. All but the first are stored apart."""
    lines = read_table(spark, tables_dir, "app_event_tsv")
    quarantine_bad_lines(lines, f"{new_run_dir(spark, 'tsv_line_check')}/rejects")
    return tsv_line_status(lines).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
