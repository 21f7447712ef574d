"""Helpers for running small jobs concurrently, as each is dominated by single-threaded planning."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def run_concurrently(
    check: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run `check` on every case in a thread pool. Each future holds the result or the exception."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {case: pool.submit(check, case) for case in cases}


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values in the module's selected tests that use the requesting fixture."""
    return [
        test.callspec.params[param_name]
        for test in request.session.items
        if test.path == request.path and request.fixturename in test.fixturenames
    ]
