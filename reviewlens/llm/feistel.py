"""A keyed permutation of any range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class FeistelCipher:
    """A format-preserving cipher. The key and ``tweak`` select the permutation; ``inverse`` decrypts."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def permute(self, number: int, domain_size: int, tweak: str) -> int:
        """Apply the keyed permutation of ``range(domain_size)`` to ``number``."""
        if not 0 <= number < domain_size:
            raise ValueError("the number lies outside the range")
        modulus = math.isqrt(domain_size - 1) + 1
        width = modulus.bit_length() // 8 + 9
        context = self._key + f"{domain_size:x}:{tweak}".encode()

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(
                    context + bytes([round_idx]) + half.to_bytes(width)
                ).digest(width)
            )

        while True:
            left, right = divmod(number, modulus)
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
            number = left * modulus + right
            if number < domain_size:
                return number

    def respell(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute the characters found in ``alphabets`` as one mixed-radix number, preserving each one's alphabet."""
        alphabet_by_char = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        positions = [
            (index, alphabet_by_char[char])
            for index, char in enumerate(text)
            if char in alphabet_by_char
        ]
        number, domain_size = 0, 1
        for index, alphabet in positions:
            number = number * len(alphabet) + alphabet.index(text[index])
            domain_size = domain_size * len(alphabet)
        number = self.permute(number, domain_size, tweak)
        chars = list(text)
        for index, alphabet in reversed(positions):
            number, digit = divmod(number, len(alphabet))
            chars[index] = alphabet[digit]
        return "".join(chars)
