"""Fault injection for simulating a machine failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping(
    owner: object, name: str, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the enclosed block raises it.

    The failure occurs just before call number ``call``, or just after it if ``after`` is true.
    """
    original, call_count = getattr(owner, name), 0

    def fail_on_nth_call(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
