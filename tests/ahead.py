"""Run parametrized test cases concurrently, since small queries are dominated by single-threaded planning."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> dict[tuple, Future]:
    """Call ``run_case`` for each selected test using the calling fixture. Return futures keyed by the ``param_names`` values."""
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [
        tuple(test.callspec.params[name] for name in param_names)
        for test in dependent_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}
