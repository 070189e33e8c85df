"""Readers for files as they land: station and registration CSV snapshots and
census JSON responses.  Columns bind by header name; every value stays text so
the typing rules of the loads decide what parses."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_parts import read_in_parts
from .schemas import (REGISTRATION_TEXT_COLUMNS, STATE_GEOGRAPHY, STATION_COUNTRY, STATION_FUEL,
                      STATION_TEXT_COLUMNS)

# Larger CSV files are read in parts of this size, or of the session's if that is smaller.
PART_BYTES = 64 << 20


def plain_paths(spark: SparkSession, addresses: Sequence[str]) -> list[str]:
    """Paths to read from file addresses as Spark reports them, in which blanks and other
    characters are encoded.  Characters that would match several files are escaped."""
    jvm = spark.sparkContext._jvm
    plain = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(a)).toString() for a in addresses]
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in plain]


def _first_line(spark: SparkSession, address: str) -> tuple[str, int]:
    """The first line of a text file with its line end, without reading the rest, and the file's
    size, which is 0 for compressed files."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    fs = path.getFileSystem(conf)
    stream = fs.open(path)
    reader = jvm.java.util.Scanner(codec.createInputStream(stream) if codec else stream, "UTF-8")
    try:
        line = reader.findWithinHorizon("[^\r\n]*(\r\n|\r|\n)?", 0) or ""
        return line, 0 if codec else fs.getFileStatus(path).getLen()
    finally:
        reader.close()


def column_name(heading: str) -> str:
    """``EV Level1 EVSE Num`` as ``ev_level1_evse_num``: a heading of the source or of the table
    gives the table's column."""
    return re.sub(r"[^0-9a-z]+", "_", heading.lower()).strip("_")


def _csv_text(spark: SparkSession, path: str | list[str], columns: list[str], file_col: str,
              absent: Mapping[str, str] | None = None) -> DataFrame:
    """All CSV files at ``path`` as text rows, every value bound by its own file's header.

    An empty field of a present column is ''.  A column that a file's header lacks is NULL, or
    the value that ``absent`` gives for it.  Files are read together where their headers agree,
    so an archive takes one scan for each distinct header.  Files larger than ``PART_BYTES``
    or a scan's share (``spark.sql.files.maxPartitionBytes``) are read in parts.
    """
    # Spark binds the columns of all files it reads together by position, so files are grouped
    # by their first line.  Quoted fields may hold commas, doubled quotes and line breaks.
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda f: _first_line(spark, f), files))
    part_bytes = min(PART_BYTES, spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")))
    groups = defaultdict(list)
    for (header, size), file in zip(headers, files):
        groups[header, size > part_bytes and header.endswith("\n")].append(file)
    parts = []
    for (header, large), same in groups.items():
        names = [column_name(c) for c in next(csv.reader([header]), [])]
        if not names:
            continue
        if large:
            values = read_in_parts(spark, plain_paths(spark, same), len(names), part_bytes, header[len(header.rstrip("\r\n")):])
        else:
            values = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(names)))).option("header", True)
                      .option("multiLine", True).option("escape", '"').csv(plain_paths(spark, same))
                      .select("_metadata.file_name", "_metadata.file_modification_time", "*"))
        picked = [F.coalesce(F.col(f"c{names.index(c)}"), F.lit("")).alias(c) if c in names
                  else F.lit((absent or {}).get(c)).cast("string").alias(c) for c in columns]
        parts.append(values.select(F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias(file_col),
                                   F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"), *picked))
    kinds = [f"{file_col} string", "landed_at timestamp_ntz", *[f"{c} string" for c in columns]]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], ", ".join(kinds)))


def read_station_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed station CSV files as text rows with ``snapshot_file`` and ``landed_at``.  Headings
    may be those of the source's download or of the table.  A file without a fuel or country
    column was requested for electric US stations only."""
    return _csv_text(spark, path, STATION_TEXT_COLUMNS, "snapshot_file",
                     {"fuel_type_code": STATION_FUEL, "country": STATION_COUNTRY})


def read_registration_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed registration CSV files as text rows with ``file_name``."""
    return _csv_text(spark, path, REGISTRATION_TEXT_COLUMNS, "file_name")


def read_census_json(spark: SparkSession, path: str, vintage_year: int,
                     http_status: int = 200) -> DataFrame:
    """Census responses saved as files (one JSON document per file) as rows of
    ``census_landing``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.lit(vintage_year).cast("int").alias("vintage_year"),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                      .alias("fetched_at"),
                      F.lit(http_status).cast("int").alias("http_status"),
                      F.col("value").alias("body"))


def read_geography_csv(spark: SparkSession, path: str) -> DataFrame:
    """The state geography seed (state, state_name, state_fips, region,
    area_sq_miles) with FIPS codes kept as two-character text.  The header is
    checked against the expected names, so a reordered file is rejected rather
    than bound by position."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    expected = [f.name for f in STATE_GEOGRAPHY.fields]
    missing = [c for c in expected if c not in raw.columns]
    if missing:
        raise ValueError(f"geography seed lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_GEOGRAPHY.fields])
