"""What a Python worker keeps from one task to the next.

Workers live on when a stage ends and then serve the next one. If every stage left its tables
behind, the memory of a long job would be the sum of what its stages need, not the largest.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_last: dict[tuple[Callable, Hashable], Any] = {}


def kept(build: Callable, source: Hashable) -> Any:
    """``build(source)``, built again only if the worker was asked for something else meanwhile.
    What it kept before goes first."""
    key = build, source
    if key not in _last:
        _last.clear()
        _last[key] = build(source)
    return _last[key]
