"""A keyed permutation of the non-negative integers below an arbitrary bound.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). The round function is keyed BLAKE2b.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from hashlib import blake2b

ROUNDS = 10


class FeistelCipher:
    """Permutes integers under a ``key``, or applies the inverse permutation if ``inverse`` is set."""

    def __init__(self, key: str | bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = blake2b(key.encode() if isinstance(key, str) else key).digest()
        self._inverse = inverse

    def permute(
        self,
        value: int,
        bound: int,
        tweak: str,
        allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the domain of ``allowed`` integers below ``bound``. It must be in that domain.

        Uses cycle walking: the Feistel network permutes an enclosing range of perfect-square size, and is reapplied
        until the result is in the domain. Each ``tweak`` gives an independent permutation.
        """
        modulus = math.isqrt(bound - 1) + 1
        base_hasher = blake2b(f"{tweak}|{bound}|".encode(), key=self._key)

        def round_function(round_idx: int, half: int) -> int:
            hasher = base_hasher.copy()
            hasher.update(f"{round_idx}|{half}".encode())
            return int.from_bytes(hasher.digest(), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < bound and allowed(value):
                return value
