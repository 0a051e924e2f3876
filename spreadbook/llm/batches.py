"""Bounded memory in the Python processes of tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import pyarrow as pa

RUN_CHARS = 1 << 20


def bounded_runs(texts: Sequence[str | None], max_chars: int = RUN_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of at most ``max_chars`` characters, or of one longer text."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        length = len(text or "")
        if at > start and size + length > max_chars:
            yield slice(start, at)
            start, size = at, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def release_memory() -> None:
    """Gives freed memory back to the system.

    Spark keeps a Python process for many tasks, so what one stage needed would else
    stay with it through all later ones.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
