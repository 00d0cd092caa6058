"""Whether every record of some files reached the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.transactions import is_json_object


def content(text: Column) -> Column:
    """A digest of a JSON object's keys and values, whatever their order, layout and
    escaping; NULL for other text."""
    return F.when(is_json_object(text), F.unhex(F.sha2(F.to_json(F.try_parse_json(text)), 256)))


def undelivered_records(records: DataFrame, messages: DataFrame) -> DataFrame:
    """The records (file_name, line_no, body) whose content ``messages`` (body) hold
    fewer times than the files: the first record of each such content, in_files and
    in_feed.

    Both sides meet in one aggregation over digests, so no text is shuffled.  A
    generator makes the digests: the filter on them then stays above it, where as a
    plain projection Catalyst would push the filter, and with it another encoding of
    the whole record for each use of its text, down into the scan and its joins.
    """
    place = F.struct("file_name", "line_no")
    digest = F.explode(F.array(content(F.col("body")))).alias("content")
    exported = records.select(digest, place.alias("place"))
    sent = messages.select(digest, F.lit(None).cast(exported.schema["place"].dataType).alias("place"))
    counts = exported.union(sent).where("content is not null").groupBy("content").agg(
        F.min("place").alias("first"), F.count("place").alias("in_files"), F.count_if(F.col("place").isNull()).alias("in_feed"))
    return counts.where("in_feed < in_files").select("first.file_name", "first.line_no", "in_files", "in_feed")
