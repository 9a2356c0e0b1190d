import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.entities import ENTITIES
from larder.plans.lakehouse import Lakehouse
from larder.registry import QUERIES
from larder.session import create_literal_df, create_local_session
from larder.sources.files import FileSystem
from larder.sources.landing import LandingFolder
from tests.awkward import make_edge_case_tables
from tests.support import Crash, Outcome, day, write_text_file, write_data_folder


@pytest.fixture(scope="session")
def spark():
    # Test inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = create_local_session(
        overrides={
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.files.openCostInBytes": "4k",
            "spark.sql.files.minPartitionNum": 2,
            "spark.driver.extraJavaOptions": jvm_options,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by name: three generated, one with edge cases and one empty."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def running_queries(request, spark, folders):
    """Run the queries for a module's selected tests concurrently, since each mostly waits."""

    def run_query(query, folder):
        return Outcome(
            QUERIES[query](spark, folders[folder]).toArrow(), folders[folder]
        )

    tests = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in tests if "outcome" in item.fixturenames)
    unique_cases = dict.fromkeys((case["query"], case["folder"]) for case in cases)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_queries, query, folder):
    """Return the result of the test's ``query`` on the data folder named by ``folder``."""
    return running_queries[query, folder].result()


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows and a schema given as ``"name type, ..."`` or a mapping."""

    def create_df(rows, columns):
        if isinstance(columns, str):
            columns = dict(column.split() for column in columns.split(","))
        return create_literal_df(spark, list(rows), columns)

    return create_df


@pytest.fixture
def house(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def land(tmp_path):
    """Write one batch of CSV records, keyed by entity name, to the landing folder."""

    def write_batch(batch_id, records, name="data.csv"):
        for entity in ENTITIES:
            if entity.name in records:
                folder = (
                    tmp_path
                    / f"landing/{entity.name}/batch_id={batch_id}/load_date={day(batch_id)}"
                )
                write_text_file(
                    folder / name,
                    ",".join(entity.source_columns),
                    *records[entity.name],
                )

    return write_batch


@pytest.fixture
def crash_before_marker(monkeypatch):
    """Crash the next write to a matching path after writing its data but before its marker."""

    def inject_crash(path_substring):
        original_write_note = FileSystem.write_note
        crash_pending = [True]

        def fail_once(self, path, payload):
            if path_substring in path and crash_pending and crash_pending.pop():
                raise Crash(path)
            original_write_note(self, path, payload)

        monkeypatch.setattr(FileSystem, "write_note", fail_once)

    return inject_crash
