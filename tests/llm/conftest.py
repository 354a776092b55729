import pytest

from rowcast.distributed.joins import BROADCAST_BYTES_SETTING
from rowcast.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure) -> None:
    """Run a test twice: with broadcast joins enabled, and disabled to simulate large tables."""
    if request.param == "shuffled":
        configure(BROADCAST_BYTES_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
