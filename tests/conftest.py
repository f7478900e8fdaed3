import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

HOSPITAL_TABLES = ("patient", "address", "patient_address", "admission", "bed", "patient_bed", "stay_change",
                   "physician", "treatment", "treatment_result", "medical_condition", "medical_history",
                   "examination", "clinical_symptom", "patient_examination", "patient_symptom")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from wardline.session import build_session
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_for():
    import duckdb
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in HOSPITAL_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]
    return connect
