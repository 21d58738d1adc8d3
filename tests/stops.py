"""Fault injection for simulating a job failure at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from maskline.sources.store import Store


@contextmanager
def stop_at_commit(location: str, after_committing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to the store at `location`, and assert that the block raises it."""
    original_commit = Store.commit

    def failing_commit(store: Store, **metadata) -> None:
        if store.location != location or after_committing:
            original_commit(store, **metadata)
        if store.location == location:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield
