"""Fault injection for simulating a job failure just before a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from consort.sources.files import Folder


@contextmanager
def stopped_at_publication(root: Path, number: int) -> Iterator[None]:
    """Fail the ``number``-th table write under ``root`` just before its version file is created."""
    original_create = Folder.create
    call_counter = count(1)
    message = "stopped by the test"

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).is_relative_to(root) and next(call_counter) == number:
            raise RuntimeError(message)
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(Folder, "create", create_or_fail)
        yield
