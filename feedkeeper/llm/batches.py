"""Texts cut into words and gathered for array work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Words worked on together, unless a single text has more.
GROUP_WORDS = 1 << 18


def word_groups(texts: Iterable[str | None], most: int = GROUP_WORDS) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups of neighbouring texts with at most ``most`` words or one text."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if group and size + len(words) > most:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group
