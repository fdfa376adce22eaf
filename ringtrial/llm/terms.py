"""Splitting texts into terms: runs of letters (and digits), every character beyond ASCII being a letter."""

from __future__ import annotations

from collections.abc import Iterator

SLICE_BYTES = 1 << 20


def _table(keep_digits: bool) -> bytes:
    """Byte by byte: A-Z as a-z, other bytes of terms as they are, the rest as blanks."""
    kept = lambda b: b >= 0x80 or chr(b).isalpha() or keep_digits and chr(b).isdigit()
    return bytes(b if kept(b) else 0x20 for b in range(256)).lower()


WORDS = _table(keep_digits=False)
WORDS_AND_NUMBERS = _table(keep_digits=True)


def term_lists(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that each cover about a megabyte of it."""
    data, at = (text or b"").translate(table), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
