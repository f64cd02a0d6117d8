"""Texts of an Arrow batch, some at a time, so that a task never holds a whole batch as Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_parts(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str | None]]:
    """Runs of neighbouring texts of about ``size`` characters."""
    part, length = [], 0
    for text in texts:
        part.append(text.as_py())
        length += len(part[-1] or "")
        if length >= size:
            yield part
            part, length = [], 0
    if part:
        yield part
