"""Cutting texts into pieces of bounded size, for counting words in plain Python."""

from __future__ import annotations

from collections.abc import Iterator

#: A translate table that lowers A-Z.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

PIECE_BYTES = 1 << 20


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Consecutive pieces of about `size` bytes, each cut at a blank, so that no word is split."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end
