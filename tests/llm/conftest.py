from __future__ import annotations

import pytest

from waxledger.llm.extraction.main_text import fit_default_extractor


@pytest.fixture(scope="session")
def extractor():
    return fit_default_extractor()
