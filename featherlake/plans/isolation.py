"""Work on many features at once that a few bad ones must not stop."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

T = TypeVar("T")


def run_by_halves(names: Sequence[str], work: Callable[[list[str]], T]) -> tuple[list[T], dict[str, Exception]]:
    """Run ``work`` over ``names``; where it fails, over each half of them, down to single names.

    Returns the results of the runs that worked, which cover every good name once, and the error of
    each name that fails by itself. One bad name among n costs about 2 log2(n) runs, none costs one.
    """
    names = list(names)
    if not names:
        return [], {}
    try:
        return [work(names)], {}
    except Exception as error:
        if len(names) == 1:
            return [], {names[0]: error}
    middle = len(names) // 2
    done, failed = run_by_halves(names[:middle], work)
    more, also_failed = run_by_halves(names[middle:], work)
    return done + more, failed | also_failed
