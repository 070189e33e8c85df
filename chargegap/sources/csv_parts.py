"""Large CSV files read by many tasks, although quoted values may hold line breaks.

Spark gives a CSV file with such values to one task.  Here the file is read as lines, in parts.
A first pass finds the parts that begin inside a quoted value; then lines are put together to
records, and the few records that lie across parts from their pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A quote opens a value only as its first character, and text after the closing quote belongs
# to the value up to the next comma.
_QUOTED = r'(?:[^"]++|"")*+'
_VALUES = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+'
_OPENS = re.compile(rf'{_VALUES}"{_QUOTED}')
_STAYS_OPEN = re.compile(rf'{_QUOTED}(?:"[^,]*+,{_VALUES}"{_QUOTED})?+')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is open after the line, if one was before it or not (``inside``)."""
    return inside if '"' not in line else (_STAYS_OPEN if inside else _OPENS).fullmatch(line) is not None


def _part_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, whether it ends inside a value if it begins outside one, and inside one."""
    ends: dict = defaultdict(lambda: (False, True))
    for batch in batches:
        for path, start, line in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "line"))):
            a, b = ends[path, start]
            if line is not None:
                after = ends_inside(line, a)
                ends[path, start] = after, after if a == b else ends_inside(line, b)
    if ends:
        yield pa.RecordBatch.from_pylist([{"path": p, "start": s, "outside": a, "inside": b} for (p, s), (a, b) in ends.items()])


def _open_parts(lines: DataFrame) -> tuple[set, set]:
    """The parts that begin inside a value, and those that end inside one.  Brings one row for each
    part to the driver."""
    # Lines without a quote change nothing.
    quoted = lines.withColumn("line", F.when(F.contains("line", F.lit('"')), F.col("line")))
    parts = quoted.mapInArrow(_part_ends, "path string, start bigint, outside boolean, inside boolean").collect()
    begin, end, path, inside = set(), set(), None, False
    for part in sorted(parts):
        inside = inside and part.path == path
        path = part.path
        if inside:
            begin.add((path, part.start))
        inside = part.inside if inside else part.outside
        if inside:
            end.add((path, part.start))
    return begin, end


def _records(lines: DataFrame, opened: set) -> DataFrame:
    """Lines put together to records, without the headings.  Pieces of records that lie across parts
    are not ``whole``; the last of them ``ends`` its record."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, inside, whole, held = None, False, True, []
        for batch in batches:
            out = []
            for path, landed, start, line in zip(*(batch.column(c).to_pylist() for c in ("path", "landed", "start", "line"))):
                if part is None or part[0] != path or part[2] != start:
                    if held:
                        out.append((*part, "\n".join(held), False, False))
                    part, held, inside = (path, landed, start), [], (path, start) in opened
                    whole = not inside
                    if start == 0:
                        continue
                held.append(line)
                inside = ends_inside(line, inside)
                if not inside:
                    out.append((*part, "\n".join(held), whole, True))
                    whole, held = True, []
            if out:
                yield _batch(out)
        if held:
            yield _batch([(*part, "\n".join(held), False, False)])
    return lines.mapInArrow(rows, "path string, landed bigint, start bigint, record string, whole boolean, ends boolean")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["path", "landed", "start", "record", "whole", "ends"])


def read_in_parts(spark: SparkSession, paths: Sequence[str], columns: int, part_bytes: int, line_end: str) -> DataFrame:
    """The values ``c0``, ``c1``, ... of CSV files with one heading line, and ``file_name`` and
    ``file_modification_time`` as Spark reports them.  No task reads more than ``part_bytes`` and a line."""
    # A session of its own cuts the files alike in every pass, whatever the size of the cluster.
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    own.conf.set("spark.sql.files.openCostInBytes", "0")
    own.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    lines = own.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.unix_micros("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_block_start").alias("start"), F.make_valid_utf8("value").alias("line"))
    opened, unfinished = _open_parts(lines)
    records = _records(lines, opened).where("whole").select("path", "landed", "record")
    if unfinished:
        touched = [f"{start} {path}" for path, start in opened | unfinished]
        pieces = _records(lines.where(F.concat_ws(" ", "start", "path").isin(touched)), opened).where("not whole")
        order = Window.partitionBy("path").orderBy("start", F.desc("ends")).rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.withColumn("n", F.coalesce(F.sum(F.col("ends").cast("int")).over(order), F.lit(0)))
        joined = pieces.groupBy("path", "landed", "n").agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("pieces"))
        records = records.union(joined.select("path", "landed", F.array_join("pieces.record", "\n")))
    record = F.col("record")
    if line_end == "\r\n":  # Spark reads it as a line break inside values too.
        record = F.regexp_replace(record, "\r(\n|\\z)", "$1")
    values = F.from_csv(record, ", ".join(f"c{i} string" for i in range(columns)), {"multiLine": "true", "escape": '"', "lineSep": "\n"})
    return records.where(record != "").select(
        F.substring_index("path", "/", -1).alias("file_name"), F.timestamp_micros("landed").alias("file_modification_time"),
        values.alias("v")).select("file_name", "file_modification_time", "v.*")
