"""Shared fixtures: one local Spark session and the folders of the plant tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from plantline.session import build_session
from reference_rows import data_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(app="plantline-tests", master="local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
