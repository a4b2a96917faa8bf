"""What is remembered of words in a Python worker, which Spark keeps from one job to the next."""

from __future__ import annotations

_in_use: dict | None = None


def in_use(memory: dict) -> dict:
    """``memory``, after emptying the one used before it, so that jobs in a row don't add up in a worker."""
    global _in_use
    if _in_use is not memory:
        if _in_use is not None:
            _in_use.clear()
        _in_use = memory
    return memory
