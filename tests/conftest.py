"""Shared fixtures: one local session, the input folders, and a fresh scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from daybook.plans.installation import Installation
from daybook.session import build_session


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="daybook-tests-", dir="/tmp")
    s = build_session("local[4]", 4, checkpoint_dir=scratch)
    yield s
    s.stop()


@pytest.fixture(scope="session", autouse=True)
def parsed_once():
    """Tests that read the same folder share its parsed tables, as writing them takes most of the time."""
    persist, written = Installation.persist, {}

    def shared(self, df, label):
        if self.inputs.given or self._cdc is not None or self._batch is not None or not self.materialize:
            return persist(self, df, label)
        key = self.inputs.root, label
        if key not in written:
            written[key] = persist(self, df, label)
        return written[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Installation, "persist", shared)
        yield


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="daybook-case-", dir="/tmp")
