"""Terms of texts: runs of letters, and of digits if wanted, as the counts and rankings of this package take them."""

from __future__ import annotations

from collections.abc import Callable


def term_splitter(digits: bool) -> Callable[[bytes], list[bytes]]:
    """A function from a text in UTF-8 to its terms, in order and with repeats.

    A term is a longest run of ASCII letters and characters beyond ASCII, and of
    ASCII digits with ``digits``. Only A-Z are lower-cased.
    """
    kept = {*range(0x80, 0x100), *b"abcdefghijklmnopqrstuvwxyz", *(b"0123456789" if digits else b"")}
    table = bytes(c if c in kept else 0x20 for c in (ord(chr(c).lower()) if c < 0x80 else c for c in range(0x100)))
    return lambda text: text.translate(table).split()
