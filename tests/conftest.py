from __future__ import annotations

import os
import sys

import pytest

from gaugeflow.session import build_session

pytest.register_assert_rewrite("tests.comparing")

# Run the session and the JVM outside UTC so that tests catch any dependence on the local time zone.
LOCAL_TIME_ZONE = "America/New_York"
# Tuned for thousands of tiny jobs, which cause heavy code generation and many chmod subprocesses.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=768m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-Duser.timezone={LOCAL_TIME_ZONE} -Dderby.system.home={base_dir}"
    if sys.platform == "linux":
        java_options += f" {JVM_OPTIONS}"
    session = build_session(
        "gaugeflow tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": LOCAL_TIME_ZONE,
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
