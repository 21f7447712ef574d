"""PII detection in a single text. Variants of the same entity share a canonical `value`."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

from floodgauge.llm.names import GIVEN_NAME_KINDS, SURNAME, TITLE_KINDS

EMAIL, IBAN, CARD, SSN, IPV4, IPV6, PHONE = (
    "email iban card ssn ipv4 ipv6 phone".split()
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}(?=[ .(-])|[17]|[0-9]{2})[ .-]?"

# (prefilter, full pattern) per entity kind. A text must match the prefilter to contain the entity.
# If two matches start at the same offset, the earlier kind wins. Phone matches omit country codes.
_ENTITY_FORMATS = {
    EMAIL: ("@", r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24}"),
    IBAN: (
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CARD: (
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![\w+]|[0-9][.,])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    ),
    SSN: ("[0-9]{3}-[0-9]{2}-", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    IPV4: (
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    ),
    IPV6: (
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!\w|:\w)",
    ),
    PHONE: (
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        rf"(?<!\w)(?:(?:{_COUNTRY_CODE}\K)?"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        rf"|{_COUNTRY_CODE}\K(?:\([0-9]{{1,4}}\) ?)?[0-9](?:[ .-]?[0-9]){{5,11}})\b",
    ),
}
_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_TITLE = "|".join(TITLE_KINDS)
_KNOWN_NAME = "|".join(map(str.title, GIVEN_NAME_KINDS))
_INITIAL = r"(?: \p{Lu}\.)?"

PERSON = "person"
PREFILTER_PATTERNS = {
    kind: prefilter for kind, (prefilter, _) in _ENTITY_FORMATS.items()
}
PREFILTER_PATTERNS[PERSON] = rf"(?:(?:{_TITLE})\.?|{_KNOWN_NAME}) \p{{Lu}}"

_PATTERNS = {
    kind: regex.compile(pattern) for kind, (_, pattern) in _ENTITY_FORMATS.items()
}
_NAME_WORD = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{3,}})\b")
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.? )++(?:(?P<given>{_NAME}){_INITIAL} )?"
    rf"|(?P<given>{_KNOWN_NAME}){_INITIAL} )(?P<surname>{_NAME})\b"
)
_FEMININE_ENDING = regex.compile(r"(?<=[оеё]в|ин)а\Z")


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def luhn_remainder(number: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(product // 10 + product % 10 for product in weighted) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def normalise_surname(surname: str) -> str:
    """Lowercase a surname and strip the Slavic feminine suffix so relatives share one value."""
    return _FEMININE_ENDING.sub("", surname.lower())


def _canonicalise_value(kind: str, raw_value: str) -> str | None:
    """Return the entity's canonical form, or None if it fails validation."""
    if kind == EMAIL:
        return raw_value.lower()
    if kind == IPV4:
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == IPV6:
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    value = keep_alphanumeric(raw_value)
    # Accept 16-digit card numbers even if the Luhn check fails, since they may contain a typo.
    if kind == CARD and len(value) != 16 and luhn_remainder(value):
        return None
    return None if kind == IBAN and iban_remainder(value) != 1 else value


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names following a title or known given name, and yield every mention of their parts."""
    kinds = {}
    for person in _PERSON.finditer(text):
        if given_name := (person["given"] or "").lower():
            kind = (
                GIVEN_NAME_KINDS.get(given_name)
                or TITLE_KINDS[person.captures("title")[0]]
            )
            kinds.setdefault(given_name, kind)
        kinds.setdefault(person["surname"].lower(), SURNAME)
    for word in _NAME_WORD.finditer(text) if kinds else ():
        if kind := kinds.get(word[0].lower()):
            value = normalise_surname(word[0]) if kind == SURNAME else word[0].lower()
            yield Mention(*word.span(), kind, value)


def _find_pattern_mentions(kind: str, text: str) -> Iterator[Mention]:
    if kind == PERSON:
        yield from _find_name_mentions(text)
        return
    for match in _PATTERNS[kind].finditer(text):
        if value := _canonicalise_value(kind, match[0]):
            yield Mention(*match.span(), kind, value)


def find_mentions(
    text: str, kinds: tuple[str, ...] = tuple(PREFILTER_PATTERNS)
) -> list[Mention]:
    """Return mentions sorted by start offset, skipping any that overlap an earlier one."""
    candidates = (m for kind in kinds for m in _find_pattern_mentions(kind, text))
    mentions = []
    for mention in sorted(candidates, key=lambda m: m.start):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
