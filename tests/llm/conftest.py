import pytest

from fourmill.llm.linking import SHINGLES_PER_BLOCK
from fourmill.llm.repeats import HASHES_PER_BUCKET
from fourmill.settings import configured
from tests.llm.support import make_edge_case_documents_df
from tests.support import TINY_LIMITS


@pytest.fixture
def odd(spark):
    return make_edge_case_documents_df(spark)


@pytest.fixture
def crowded(spark):
    """Lower the limits so that a few documents require many buckets, tiles and salted joins."""
    limits = {SHINGLES_PER_BLOCK.key: 2000, HASHES_PER_BUCKET.key: 300}
    with configured(spark, TINY_LIMITS | limits):
        yield
