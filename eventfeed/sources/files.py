"""Landed text files: the same message kinds shipped to files instead of the queue.

Files live under ``landing/<topic>/dt=<day>/hour=<hh>/<file>.log``. A line is a
message once a leading byte-order mark and trailing white space (spaces, tabs,
carriage returns) are removed. A line is identified by (path, line number);
archive rows repeating both are copies of one line, while identical lines in
differently named files are different lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventfeed.sources.archive import read_table

LINE_KEY = ("path", "line_no")
TEXT_SCHEMA = StructType([StructField("value", StringType())])
#: Most folders directly below one that lines are written to.
FOLDERS = 64


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines table: ``path, line_no, value``."""
    return read_table(spark, tables_dir, "landed_lines")


def clean_line(value: Column) -> Column:
    """Drop one leading U+FEFF and any trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(F.regexp_replace(value, "^\\x{FEFF}", ""), "[ \t\r]+\\z", "")


def landed_messages(lines: DataFrame) -> DataFrame:
    """``path, line_no, message`` for each row of a lines table.

    Repeated rows of one line are kept here; drop them on the narrower rows a
    job produces, keyed by :data:`LINE_KEY`.
    """
    return lines.select(*LINE_KEY, clean_line(F.col("value")).alias("message"))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files under ``folder`` as ``path, value`` rows, one per line.

    Only ``\\n`` ends a line, so a stray carriage return inside a line does not
    split it. Files are read in parallel splits; the path comes from the
    file-source metadata column.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").schema(TEXT_SCHEMA).text(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), "value")


def text_messages(text: DataFrame) -> DataFrame:
    """Cleaned ``message`` of each text line (batch or streaming), keeping ``path``."""
    return text.select("path", clean_line(F.col("value")).alias("message"))


def write_lines_by_path(lines: DataFrame, folder: str) -> None:
    """Write a lines table back out as text, one folder per original path.

    Lines of a path go to one task, in line-number order, so each original file
    becomes one text file under ``folder/part=<number>/path=<escaped path>/``. Spark
    lists the folders directly below ``folder`` in a task each, so there are at most
    :data:`FOLDERS` of them.
    """
    (lines.select(F.pmod(F.xxhash64("path"), F.lit(FOLDERS)).alias("part"), *LINE_KEY, "value")
     .repartition("path")
     .sortWithinPartitions("part", "path", "line_no")
     .select("part", "path", "value")
     .write.mode("errorifexists")
     .option("lineSep", "\n")
     .partitionBy("part", "path")
     .text(folder))
