from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from gasledger.folders import Folder
from gasledger.operators import merges, repeats
from gasledger.session import build_session
from gasledger.store import Store
from gasledger.workspace import written
from tests.building import Stopped, TableFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, which are fastest with the JVM's C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> TableFactory:
    return TableFactory(spark)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Fail a table's next write after its files are staged and ``after_moves`` moves succeed."""
    original_move_to = Folder.move_to
    remaining_moves = {}

    def move_or_fail(source: Folder, target: Folder) -> None:
        for name in remaining_moves.keys() & Path(target.path).parts:
            remaining_moves[name] -= 1
            if remaining_moves[name] < 0:
                del remaining_moves[name]
                raise Stopped(name)
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", move_or_fail)
    return lambda name, after_moves=0: remaining_moves.update({name: after_moves})


@pytest.fixture
def plan_of(capsys, configure) -> Callable[[DataFrame], str]:
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


@pytest.fixture
def as_large(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], DataFrame]:
    """Enable duplicate prefiltering for any Parquet table size; return a function to write one."""
    monkeypatch.setattr(repeats, "LEAST_SIFTED_BYTES", 0)
    monkeypatch.setattr(repeats, "_INPUT_BYTES_PER_BLOCK", 1)
    return written


@pytest.fixture
def aggregated(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the input row count of each per-key deduplication."""
    row_counts, deduplicate = [], merges._one_per_key

    def count_and_deduplicate(df: DataFrame, *args) -> DataFrame:
        row_counts.append(df.count())
        return deduplicate(df, *args)

    monkeypatch.setattr(merges, "_one_per_key", count_and_deduplicate)
    return row_counts
