"""Large CSV files cut at the ends of records, so that many tasks can read them.

Where every line is a record, Spark cuts the file itself; only files with line breaks in values are copied.
Values may hold line breaks, so a CSV file can't be cut at any line. A line with an odd number of
quotes begins or ends a value that spans lines; counting these for each stretch of the file
tells which of its lines complete a record of the stretch before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import intermediate_path
from starmart.sources.files import file_size

#: Smaller files are read by one task.
LARGE_FILE = 128 * 1024 * 1024
#: A line that ends within a value that it begins, and one that ends a value begun before.
OPENS = r'(?:^|,)"[^"]*+(?:""[^"]*+)*+$'
CLOSES = r'^[^"]*+(?:""[^"]*+)*+"(?:,|\r?$)'
#: A line whose quotes only stand around values and doubled within them, so that it is a record of its own.
RECORD = r'^(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+))*+\z'
EDGES = "start BIGINT, first BIGINT, last BIGINT, header BIGINT"


def _lines_are_records(lines: DataFrame) -> bool:
    """Whether each line is a record of its own, for readers that take lines of only spaces for empty ones."""
    value = F.col("value")
    is_record = F.when(value.contains('"'), value.rlike(RECORD)).otherwise((value == "") | value.rlike(r"[^\x00-\x20]"))
    return lines.where(~is_record | value.endswith("\r")).isEmpty()


def _edges(lines: DataFrame) -> tuple[list[tuple], bool] | None:
    """Where records are cut, and whether lines end in CRLF; None if quotes are not in pairs.

    For each stretch: its start, the line up to which it completes an earlier record, the one from which its last
    record goes on, and that of the header.
    """
    is_odd = F.length(F.replace("value", F.lit('"'), F.lit(""))) % 2 != F.length("value") % 2
    opens, closes, odd_line = F.col("value").rlike(OPENS), F.col("value").rlike(CLOSES), F.when(is_odd, F.col("line"))
    filled = F.when(F.length("value") > 0, F.col("line"))
    stretches = lines.groupBy("start").agg(
        F.count(odd_line).alias("odd"),
        F.min(odd_line).alias("first"),
        F.max(odd_line).alias("last"),
        F.min(filled).alias("header"),
        F.min_by(F.when(F.col("start") == 0, F.col("value")), filled).alias("names"),
        F.count_if(is_odd & ~opens & ~closes).alias("stray"),
        F.count_if(is_odd & opens & ~closes).alias("opened"),
        F.count_if(is_odd & closes & ~opens).alias("closed"),
        F.count_if(is_odd & closes & opens).alias("either"),
    )
    found, inside, edges = stretches.orderBy("start").collect(), False, []
    if not found or not found[0].names or found[0].header == found[0].first or "\r" in found[0].names[:-1]:
        return None
    for at, row in enumerate(found):
        ends_inside = inside != bool(row.odd % 2)
        first = (row.first if row.odd else 2**63 - 1) if inside else None
        edges.append((row.start, first, row.last if ends_inside else None, None if at else row.header))
        inside = ends_inside
    unpaired = abs(sum(row.opened - row.closed for row in found)) > sum(row.either for row in found)
    return None if inside or unpaired or any(row.stray for row in found) else (edges, found[0].names.endswith("\r"))


def split_records(spark: SparkSession, path: str) -> str | None:
    """Where many tasks find the records of a large headed CSV file: in the file itself, if each of its lines is one.

    Otherwise they are copied to a folder of files without headers, whose lines end in a line feed. None if the file is
    small, or has quotes other than around values and doubled within: it must be read as a whole.
    """
    if file_size(spark, path) <= LARGE_FILE:
        return None
    start = F.col("_metadata.file_block_start").alias("start")
    lines = spark.read.option("lineSep", "\n").text(path).select("value", start, F.monotonically_increasing_id().alias("line"))
    if _lines_are_records(lines):
        return path
    found = _edges(lines)
    if found is None:
        return None
    edges, has_crlf = found
    if has_crlf:  # the reader takes CRLF for a line feed in all of such a file
        lines = lines.withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    folder = intermediate_path(spark, "records")
    marked = lines.join(F.broadcast(spark.createDataFrame(edges, EDGES)), "start").where("header IS NULL OR line > header")
    is_apart = F.coalesce(F.col("line") <= F.col("first"), F.lit(False)) | F.coalesce(F.col("line") >= F.col("last"), F.lit(False))
    marked.where(~is_apart).select("value").write.text(folder)
    # At most one record for each place where the file is cut.
    marked.where(is_apart).repartition(1).sortWithinPartitions("start", "line").select("value").write.mode("append").text(folder)
    return folder
