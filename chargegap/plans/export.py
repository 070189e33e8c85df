"""Dashboard export: the six marts and the KPI object as ordered JSON datasets,
their read-back check, and publishing only when something changed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import (DateType, DecimalType, DoubleType, FloatType, StructType,
                               TimestampNTZType, TimestampType)

from ..operators import multiset_diff
from .insights import export_order

# Dataset name -> model it comes from.
DATASETS = {
    "stations_by_state": "stations_by_state",
    "stations_by_city": "stations_by_city",
    "ev_density": "station_density",
    "adoption_vs_infrastructure": "adoption_vs_infrastructure",
    "stations_by_region": "stations_by_region",
    "stations_over_time": "stations_over_time",
    "kpis": "national_kpis",
}


def normalize_export(df: DataFrame) -> DataFrame:
    """Lower-case field names, decimals and floats rounded to 4 places, dates
    as YYYY-MM-DD text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DecimalType, DoubleType, FloatType)):
            c = F.bround(c.cast("double"), 4)
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(c.alias(f.name.lower()))
    return df.select(*cols)


def _ordered(dataset: str, df: DataFrame) -> DataFrame:
    """The dataset in export order.  A global sort range-partitions the rows, so
    part file i holds the i-th range and the files, read in name order, give the
    export order; no task sees the whole dataset."""
    return df.orderBy(*export_order(dataset)) if dataset != "kpis" else df


def dataset_path(out_dir: str, dataset: str) -> str:
    return f"{out_dir.rstrip('/')}/{dataset}.json"


def dashboard_export(marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the seven datasets as JSON Lines in export order, NULL fields kept,
    replacing the previous export.  Returns (dataset, records)."""
    def write(item: tuple[str, str]) -> None:
        dataset, model = item
        df = normalize_export(marts[model])
        (_ordered(dataset, df).write.mode("overwrite").option("ignoreNullFields", False)
         .json(dataset_path(out_dir, dataset)))

    # The seven writes are independent Spark jobs and run concurrently.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        list(pool.map(write, DATASETS.items()))
    counts = [marts[model].agg(F.count(F.lit(1)).alias("records"))
              .select(F.lit(dataset).alias("dataset"), "records")
              for dataset, model in DATASETS.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _array_document(dataset: str, df: DataFrame) -> DataFrame:
    """One row holding the dataset as a JSON array (an object for the KPIs), in
    export order, NULL fields kept.  Built in one task from export-sized rows."""
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    if dataset == "kpis":
        return df.select(record.alias("value"))
    pos = F.row_number().over(Window.orderBy(*export_order(dataset)))
    items = df.select(F.struct(pos.alias("pos"), record.alias("json")).alias("item"))
    listed = items.agg(F.array_sort(F.collect_list("item")).alias("items"))
    body = F.concat_ws(",\n", F.transform("items", lambda x: x["json"]))
    return listed.select(F.concat(F.lit("[\n"), body, F.lit("\n]")).alias("value"))


def write_array_files(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> None:
    """Write each dataset as one ``<dataset>.json`` file holding a JSON array (the
    KPIs as one object), the layout a static dashboard fetches directly."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    first = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{next(iter(DATASETS))}.json")
    if first.getFileSystem(conf).exists(first):
        raise FileExistsError(f"{out_dir} already holds an export; array files go to a new folder")
    for dataset, model in DATASETS.items():
        staging = f"{out_dir.rstrip('/')}/_staging_{dataset}"
        doc = _array_document(dataset, normalize_export(marts[model]))
        doc.coalesce(1).write.mode("overwrite").text(staging)
        src_dir = jvm.org.apache.hadoop.fs.Path(staging)
        fs = src_dir.getFileSystem(conf)
        part = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().startswith("part-")][0]
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{dataset}.json")
        fs.rename(part, target)
        fs.delete(src_dir, True)  # the staging folder was made by this call


def written_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """(dataset, records) counted from the exported files themselves."""
    out = None
    for dataset in DATASETS:
        c = spark.read.text(dataset_path(out_dir, dataset)).agg(F.count(F.lit(1)).alias("records"))
        c = c.select(F.lit(dataset).alias("dataset"), F.col("records").cast("bigint"))
        out = c if out is None else out.unionByName(c)
    return out


def read_exported(spark: SparkSession, out_dir: str, dataset: str, schema: StructType | str) -> DataFrame:
    """An exported dataset read back with an explicit schema (dates as text)."""
    return spark.read.schema(schema).json(dataset_path(out_dir, dataset))


def exported_lines(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """The exported records as text with their 1-based position in the export:
    files in name order, lines in file order.  Each file is read whole by one
    task (a file is one range of the sorted export); the file offsets come from a
    window over the small per-file count table."""
    files = spark.read.text(dataset_path(out_dir, dataset), wholetext=True).select(
        F.col("_metadata.file_name").alias("_file"),
        F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("_lines"))
    lines = (files.select("_file", F.posexplode("_lines").alias("_line", "value"))
             .where(F.col("value") != ""))
    per_file = lines.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return lines.join(offsets, "_file", "inner").select(
        (F.col("_off") + F.col("_line") + 1).alias("_pos"), "value")


def _read_lines(spark: SparkSession, out_dir: str, dataset: str, schema: StructType) -> DataFrame:
    """The exported records parsed with an explicit schema, with their position."""
    parsed = exported_lines(spark, out_dir, dataset).select(
        "_pos", F.from_json("value", schema).alias("r"))
    return parsed.select("_pos", "r.*")


def export_readback(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Read every exported dataset back with an explicit schema and check that
    the records equal the normalized source rows, in export order."""
    results = []
    for dataset, model in DATASETS.items():
        expected = normalize_export(marts[model])
        try:
            actual = _read_lines(spark, out_dir, dataset, expected.schema)
            actual.schema  # resolve now so a missing dataset is caught here
        except AnalysisException:
            results.append(spark.createDataFrame(
                [(dataset, None, False)], "dataset string, records bigint, matches boolean"))
            continue
        order = export_order(dataset) if dataset != "kpis" else [F.lit(1)]
        exp = expected.select(F.row_number().over(Window.orderBy(*order)).alias("_pos"), "*")
        cols = expected.columns
        same = F.lit(True)
        for c in cols:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}"))
        j = actual.alias("a").join(exp.alias("e"), F.col("a._pos") == F.col("e._pos"), "full_outer")
        summary = j.agg(F.count(F.col("a._pos")).alias("records"),
                        F.bool_and(F.coalesce(same, F.lit(False))).alias("matches"))
        results.append(summary.select(F.lit(dataset).alias("dataset"), "records",
                                      F.coalesce("matches", F.lit(True)).alias("matches")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def is_published(spark: SparkSession, published_dir: str) -> bool:
    """Whether a publication has completed: the headline figures are written last."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(dataset_path(published_dir, list(DATASETS)[-1]))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def export_changes(spark: SparkSession, new_dir: str, published_dir: str | None) -> DataFrame:
    """Records added and removed between a new export and the published one
    (everything is added when nothing is published yet)."""
    out = None
    for dataset in DATASETS:
        new = spark.read.text(dataset_path(new_dir, dataset)).select(F.col("value").alias("record"))
        try:
            old = (spark.read.text(dataset_path(published_dir, dataset))
                   .select(F.col("value").alias("record"))) if published_dir else None
            if old is not None:
                old.schema
        except AnalysisException:
            old = None
        if old is None:
            old = new.where(F.lit(False))
        diff = multiset_diff(new, old, ["record"]).select(F.lit(dataset).alias("dataset"), "*")
        out = diff if out is None else out.unionByName(diff)
    return out


def publish_if_changed(spark: SparkSession, new_dir: str, published_dir: str) -> DataFrame:
    """Copy the new export over the published one only when some dataset
    differs; returns the listed changes (empty when nothing changed)."""
    # The change list is written first: it must not be re-read after the
    # published copy has been replaced.
    changes_path = f"{new_dir.rstrip('/')}/_changes"
    export_changes(spark, new_dir, published_dir).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    if changes.isEmpty():
        return changes
    for dataset in DATASETS:
        # A global sort on the export position keeps the record order across
        # the published part files.
        (exported_lines(spark, new_dir, dataset).orderBy("_pos").select("value")
         .write.mode("overwrite").text(dataset_path(published_dir, dataset)))
    return changes
