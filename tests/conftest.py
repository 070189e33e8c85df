import os
import tempfile

import pytest

from chargegap.session import build_session

TABLES = ["station_landing", "station_loaded", "registration_landing", "registration_loaded",
          "census_landing", "population_loaded", "state_geography", "source_checks"]


def data_dir(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("chargegap-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.sql.maxMetadataStringLength": "2000"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(folder: str):
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con
    return connect
