"""Refresh the station table as snapshot files land.

A file stream over the landing folder feeds ``foreachBatch``.  Each
micro-batch applies only its newest snapshot (by the date in the file name),
and only when that date is later than the snapshot already applied, by this stream
or by a batch load; the date is the label of the station table's version.  Applying
a snapshot replaces the station table and rebuilds the models; a run that stopped
during the build is followed by the build alone.  The stream's checkpoint records
which files were processed, so a restart resumes after the last one and a run with
no new file changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.build import build_models, stations_built
from ..plans.loaders import applied_snapshots, apply_snapshot
from ..plans.loads import files_of_day, landed_files, newest_date, rows_of_files, snapshot_date
from ..plans.models import Models
from ..sources.landing import plain_paths, read_station_csv
from ..sources.schemas import STATION_LANDING
from ..sources.warehouse import Warehouse


def apply_batch(spark: SparkSession, batch: DataFrame, warehouse: Warehouse,
                registration_loaded: DataFrame, population_loaded: DataFrame,
                state_geography: DataFrame, as_of_year: int | None = None,
                ingested_at: _dt.datetime | None = None) -> bool:
    """Apply the newest snapshot of one micro-batch, then bring the models up to date;
    False when the station table stays as it is."""
    files = landed_files(batch)
    newest = newest_date(files)
    applies = apply_snapshot(warehouse, rows_of_files(batch, files_of_day(files, newest)), newest, ingested_at)
    if applied_snapshots(warehouse) and not stations_built(warehouse):
        models = Models(warehouse.read("raw", "station_loaded"), registration_loaded, population_loaded,
                        state_geography, as_of_year=as_of_year)
        build_models(spark, models, warehouse)
    return applies


def refresh_on_arrival(spark: SparkSession, landing_dir: str, warehouse_root: str,
                       checkpoint_location: str, registration_loaded: DataFrame,
                       population_loaded: DataFrame, state_geography: DataFrame,
                       as_of_year: int | None = None, max_files_per_trigger: int | None = None,
                       landing_format: str = "parquet") -> DataFrame:
    """Process every landed file not yet seen (``availableNow``) and return the
    station table as it stands afterwards.

    ``landing_format`` is ``parquet`` for files with the ``station_landing``
    columns, or ``csv`` for raw snapshot CSV files.  CSV columns must bind by
    header name, which a streaming CSV schema cannot do, so for CSV the stream
    only reports which files arrived and the newest one is read with the batch
    CSV reader."""
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.create_layers()
    if landing_format == "parquet":
        reader = spark.readStream.schema(STATION_LANDING)
    elif landing_format == "csv":
        reader = spark.readStream.format("text")
    else:
        raise ValueError(f"unsupported landing format {landing_format!r}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    if landing_format == "parquet":
        stream = reader.parquet(landing_dir)
    else:
        stream = reader.load(landing_dir).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("snapshot_file"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if landing_format == "csv":
            batch = _newest_csv_files(spark, batch)
            if batch is None:
                return
        apply_batch(spark, batch, warehouse, registration_loaded, population_loaded,
                    state_geography, as_of_year)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return warehouse.read("raw", "station_loaded")


def _newest_csv_files(spark: SparkSession, arrivals: DataFrame) -> DataFrame | None:
    """The landed rows of the newest snapshot among the files of one batch.
    Only file paths reach the driver (one per arrived file of that day)."""
    files = arrivals.select("path", "snapshot_file").distinct()
    newest = files.select(F.max(snapshot_date("snapshot_file"))).first()[0]
    if newest is None:
        return None
    paths = [r.path for r in files.where(snapshot_date("snapshot_file") == F.lit(newest)).collect()]
    return read_station_csv(spark, plain_paths(spark, paths))
