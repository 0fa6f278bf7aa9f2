"""Tables that a Python worker builds once and keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[tuple[str, Hashable], Any] = {}


def kept(kind: str, key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for this key in this process.

    Workers outlive the stage that started them. So what other kinds of work
    left behind is let go first, and a job of many stages needs no more memory
    than its largest one.
    """
    if (kind, key) not in _kept:
        for old in [k for k in _kept if k[0] != kind]:
            del _kept[old]
        _kept[kind, key] = build()
    return _kept[kind, key]
