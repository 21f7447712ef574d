"""Generates keyed, deterministic surrogates for entities and formats them like the originals."""

import hashlib
import hmac
import ipaddress
import unicodedata
from collections.abc import Sequence
from string import ascii_uppercase, digits

from floodgauge.llm import entities
from floodgauge.llm.names import SCRIPTS, SURNAME, script_name

# Surrogates grow by one character or syllable after a fixed number of collisions, so that a free
# value can be found even when a format's value space is nearly exhausted.
_ATTEMPTS_PER_LENGTH = 16
_ATTEMPTS_WITH_LISTED_NAMES = 2
_BLOCK_SIZE = 128


class _KeyedRandom:
    """Deterministic pseudorandom generator whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *seed_parts: object):
        self._state = hmac.digest(key, repr(seed_parts).encode(), "sha256")

    def pick(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def digits(self, count: int) -> str:
        return "".join(self.pick(digits) for _ in range(count))

    def like(self, char: str) -> str:
        """Return a random character of the same class; non-alphanumerics are unchanged.

        Letters keep their script and, for known scripts, remain vowels or consonants.
        """
        if not char.isalpha():
            return self.pick(digits) if char.isalnum() else char
        if script := SCRIPTS.get(script_name(char)):
            is_vowel = unicodedata.normalize("NFD", char)[0] in script.vowels
            return self.pick(script.vowels if is_vowel else script.consonants)
        block_start = ord(char) - ord(char) % _BLOCK_SIZE
        block = map(chr, range(block_start, block_start + _BLOCK_SIZE))
        char_class = unicodedata.category(char), script_name(char)
        candidates = [
            c for c in block if (unicodedata.category(c), script_name(c)) == char_class
        ]
        return self.pick(candidates)


def _generate_name(kind: str, value: str, attempt: int, draws: _KeyedRandom) -> str:
    script = SCRIPTS.get(script_name(value[0]))
    if script is None:
        return "".join(map(draws.like, value + value[-1] * attempt))
    if attempt < _ATTEMPTS_WITH_LISTED_NAMES and kind in script.names:
        return draws.pick(script.names[kind].split())
    length = max(attempt, 2)
    syllables = (
        draws.pick(script.consonants) + draws.pick(script.vowels) for _ in range(length)
    )
    return "".join(syllables) + draws.pick(script.endings[kind].split())


def _generate_card(value: str, extra: int, draws: _KeyedRandom) -> str:
    """Generate a card number on the same network with a valid Luhn check digit."""
    body = value[0] + draws.digits(len(value) - 2 + extra)
    return body + str(-entities.luhn_remainder(body + "0") % 10)


def _generate_iban(value: str, extra: int, draws: _KeyedRandom) -> str:
    """Generate an IBAN with the same country code and valid check digits."""
    chars = (
        draws.pick(digits if char.isdigit() else ascii_uppercase) for char in value[4:]
    )
    account = "".join(chars) + draws.digits(extra)
    return f"{value[:2]}{98 - entities.iban_remainder(f'{value[:2]}00{account}'):02}{account}"


def _generate_email(value: str, extra: int, draws: _KeyedRandom) -> str:
    """Generate an email address with the same format and top-level domain."""
    prefix, _, tld = value.rpartition(".")
    return "".join(map(draws.like, "x" * extra + prefix)) + "." + tld


def _generate_national_number(value: str, extra: int, draws: _KeyedRandom) -> str:
    return draws.pick("234578") + draws.digits(len(value) - 1 + extra)


def _generate_ipv4(value: str, extra: int, draws: _KeyedRandom) -> str:
    octets = [draws.pick(range(1, 224)), *(draws.pick(range(256)) for _ in range(3))]
    return ".".join(map(str, octets)) + draws.digits(extra)


def _generate_ipv6(value: str, extra: int, draws: _KeyedRandom) -> str:
    groups = (f"{draws.pick(range(1 << 16)):x}" for _ in range(7))
    return str(
        ipaddress.IPv6Address(":".join([value.partition(":")[0] or "0", *groups]))
    )


_GENERATORS = {
    entities.EMAIL: _generate_email,
    entities.IBAN: _generate_iban,
    entities.CARD: _generate_card,
    entities.SSN: _generate_national_number,
    entities.PHONE: _generate_national_number,
    entities.IPV4: _generate_ipv4,
    entities.IPV6: _generate_ipv6,
}


def propose(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate in the format of `value`. Attempts are independent."""
    draws = _KeyedRandom(key, kind, value, attempt)
    if kind in _GENERATORS:
        return _GENERATORS[kind](value, attempt // _ATTEMPTS_PER_LENGTH, draws)
    return _generate_name(kind, value, attempt, draws)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators, letter case and feminine ending to a surrogate."""
    if kind not in _GENERATORS:
        is_feminine = (
            kind == SURNAME and entities.normalise_surname(original) != original.lower()
        )
        name = surrogate + original[-1].lower() * is_feminine
        return name.upper() if original.isupper() else name.title()
    if kind in (entities.IPV4, entities.IPV6):
        return surrogate.upper() if original.isupper() else surrogate
    if kind == entities.EMAIL:
        pairs = zip(original.ljust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    chars = iter(surrogate)
    return "".join(next(chars) if old.isalnum() else old for old in original) + "".join(
        chars
    )
