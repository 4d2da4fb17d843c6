"""Shared corpus fixtures for the LLM tests."""

import pytest


@pytest.fixture(params=["sample", "odd", "empty"])
def any_corpus(request):
    """Parametrize over the sample, edge-case and empty corpus directories. The edge-case run uses ``at_scale``."""
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(
        "medium_dir" if request.param == "sample" else f"{request.param}_corpus"
    )
