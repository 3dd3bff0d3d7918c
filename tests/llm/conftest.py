import pytest

from padron.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", app="padron-corpus-tests", shuffle_partitions=4)


@pytest.fixture
def texts(spark):
    """Builds a table of documents from (id, text) pairs, with an extra column named like none of ours."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, source string")
    return build


@pytest.fixture
def passages():
    """Invented words: numbered, so that every passage is different unless it is repeated on purpose."""
    def build(first, count, prefix="w"):
        return " ".join(f"{prefix}{k}" for k in range(first, first + count))
    return build
