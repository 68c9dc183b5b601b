import os
from pathlib import Path

import pytest

from newsloom.models.tokens import tokenizer_path
from newsloom.queries.encoders import TOKENIZER_FILE
from newsloom.session import build_session
from newsloom.sources.catalog import Catalog
from newsloom.sources.lookups import Taxonomy
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(spark, data_root) -> Catalog:
    return Catalog(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def small(spark, data_root) -> Catalog:
    return Catalog(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize tests over the sample datasets; "odd" contains extra nulls and duplicates."""
    if not (data_root / request.param).is_dir():
        pytest.skip(f"There are no {request.param} tables")
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the vocabulary files")
    return str(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so tests exercise the join strategies used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def taxonomy() -> Taxonomy:
    topic_names = dict(
        enumerate(["Economy", "Energy", "Conflict", "Services", "Politics", "Culture"])
    )
    keywords = {
        0: {"en": ["bank", "interest rate"], "fr": ["marché"]},
        1: {"en": ["oil", "OPEC"], "fr": ["pétrole"]},
        2: {"en": ["army"]},
        3: {"en": ["school", "clinic", "clinic"]},
        4: {"en": ["party"]},
        5: {"en": ["art"]},
    }
    return Taxonomy(topic_names, keywords)
