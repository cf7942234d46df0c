"""MD5 of many texts at once, for tests that hash every unit thousands of times.

The texts differ from call to call only in a salt before them, so their bytes are laid out
once; each of MD5's steps is then taken for all texts together.
"""

from __future__ import annotations

import math

import numpy as np

_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_ORDER = [(1, 0), (5, 1), (3, 5), (7, 0)]  # step i of a round reads word factor * i + start
_MASK = 0xFFFFFFFF


class SaltedTexts:
    """Texts of equal length, as a matrix of bytes with one row per text."""

    def __init__(self, texts: np.ndarray):
        self.texts = texts
        self.layouts: dict[int, list[np.ndarray | int]] = {}

    def _layout(self, salt: int) -> list[np.ndarray | int]:
        """MD5's 32-bit words for a salt of that many zero bytes; a word equal in all texts is one number."""
        if salt not in self.layouts:
            n, length = self.texts.shape
            end = salt + length
            padded = np.zeros((n, (end + 8) // 64 * 64 + 64), np.uint8)
            padded[:, salt:end] = self.texts
            padded[:, end] = 0x80
            padded[:, -8:] = np.frombuffer((8 * end).to_bytes(8, "little"), np.uint8)
            words = np.ascontiguousarray(padded.view("<u4").T)
            self.layouts[salt] = [w if salt < 4 * i + 4 and 4 * i < end else int(w[0]) for i, w in enumerate(words)]
        return self.layouts[salt]

    def heads(self, salts: list[bytes], salt: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first 8 hex digits of md5(salts[salt[i]] || texts[row[i]]) as a number, for each i.

        The salts have equal lengths.
        """
        if not len(row):
            return np.zeros(0, np.uint32)
        length = len(salts[0])
        words = [w if isinstance(w, int) else w[row] for w in self._layout(length)]
        padded = np.frombuffer(b"".join(s.ljust(-(-length // 4) * 4, b"\0") for s in salts), "<u4").reshape(len(salts), -1)
        for i, word in enumerate(padded.T):
            words[i] = words[i] | word[salt]
        state = [np.full(len(row), s, np.uint32) for s in _START]
        for block in range(0, len(words), 16):
            state = [old + new for old, new in zip(state, _mixed(state, words[block : block + 16]))]
        return state[0].byteswap()


def _mixed(state: list[np.ndarray], words: list[np.ndarray | int]) -> tuple[np.ndarray, ...]:
    a, b, c, d = state
    for i in range(64):
        kind = i // 16
        if kind == 0:
            f = ((c ^ d) & b) ^ d
        elif kind == 1:
            f = ((b ^ c) & d) ^ c
        elif kind == 2:
            f = b ^ c ^ d
        else:
            f = (~d | b) ^ c
        factor, start = _ORDER[kind]
        word = words[(factor * i + start) % 16]
        f += a
        if isinstance(word, int):
            f += (_SINES[i] + word) & _MASK
        else:
            f += _SINES[i]
            f += word
        turn = _TURNS[kind][i % 4]
        high = f << turn
        f >>= 32 - turn
        f |= high
        f += b
        a, b, c, d = d, f, b, c
    return a, b, c, d
