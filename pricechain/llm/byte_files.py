"""Files of arbitrary bytes, written and committed by Spark.

Spark's text writer puts out each row's bytes as they are and a separator after
it. A format whose rows all end alike can so be written to any file system
Spark knows, with the safe commit that covers lost and repeated tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Readers take a file as a whole, so it has to fit in little memory.
FILE_BYTES = 256 << 20


def write_rows(rows: DataFrame, path: str, ending: str, most: int) -> None:
    """Write the one binary column of `rows` to files under `path`, `most` rows to a file; `ending` follows each row."""
    column = rows.columns[0]
    rows.select(F.col(column).cast("string").alias("value")).write.option("lineSep", ending).option("maxRecordsPerFile", most).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: path and content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
