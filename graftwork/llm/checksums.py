"""Checksum and format validators that distinguish real credentials from false positives."""

from __future__ import annotations

import json
import string
from base64 import urlsafe_b64decode
from functools import reduce
from hashlib import sha256
from zlib import crc32

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# The Bech32 alphabet and checksum generator, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_crc(token: str) -> bool:
    """Return whether the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == crc32(body[:-6].encode())


def has_hex_crc(token: str) -> bool:
    """Return whether the part after the last underscore is the little-endian CRC-32 of the rest."""
    body, _, checksum = token.rpartition("_")
    return crc32(body.encode()).to_bytes(4, "little").hex() == checksum


def has_base58_check(token: str) -> bool:
    """Return whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    decoded = number.to_bytes(-(-number.bit_length() // 8), "big")
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def has_bech32_check(token: str) -> bool:
    """Return whether a Bech32 string has a valid checksum, ignoring case."""
    prefix, _, data = token.lower().rpartition("1")
    if not set(data) <= set(_BECH32):
        return False
    high, low = zip(*(divmod(ord(character), 32) for character in prefix))
    state = 1
    for value in (*high, 0, *low, *map(_BECH32.index, data)):
        overflow = state >> 25
        state = (state & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            state ^= term * (overflow >> bit & 1)
    return state == 1


def has_luhn_digit(number: str) -> bool:
    """Return whether the digits of a payment card number pass the Luhn check."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_web_token_header(token: str) -> bool:
    """Return whether the part before the first dot is a JWT header: Base64 JSON containing ``alg``."""
    try:
        header = json.loads(urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return "alg" in header


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
