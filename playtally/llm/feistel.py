"""Format-preserving encryption: keyed permutations of integer ranges and fixed-format strings."""

from collections.abc import Sequence
from hashlib import blake2b
from math import isqrt, prod
from string import ascii_lowercase, digits

ROUNDS = 10
ALPHABET_BY_SYMBOL = {
    symbol: alphabet for alphabet in (digits, ascii_lowercase) for symbol in alphabet
}


class FeistelCipher:
    """A balanced Feistel network with cycle walking (Black and Rogaway, 2002) over keyed BLAKE2b.

    Each ``tweak`` selects an independent permutation. With ``inverse`` set, all methods decrypt.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = blake2b(key).digest()
        self._inverse = inverse

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` through a keyed permutation of ``range(domain_size)``."""
        modulus = isqrt(domain_size - 1) + 1
        while True:
            value = self._network(value, modulus, f"{tweak}/{domain_size}")
            if value < domain_size:
                return value

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute the values as one mixed-radix integer, keeping each within its own domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def symbols(self, text: str, tweak: str) -> str:
        """Encrypt a string of digits and lowercase ASCII letters, preserving character classes."""
        return "".join(
            self.choices(text, [ALPHABET_BY_SYMBOL[symbol] for symbol in text], tweak)
        )

    def _network(self, value: int, modulus: int, tweak: str) -> int:
        left, right = divmod(value, modulus)
        if self._inverse:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(tweak, round_index, left)
                ) % modulus, left
        else:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(tweak, round_index, right)) % modulus,
                )
        return left * modulus + right

    def _noise(self, tweak: str, round_index: int, half: int) -> int:
        return int.from_bytes(
            blake2b(f"{tweak}/{round_index}/{half}".encode(), key=self._key).digest()
        )
