"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each format's function returns a pseudonym with the same length and separators, or None if the match fails
validation. Numbers and dates are permuted by value, so differently formatted occurrences remain linkable.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from reviewlens.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)
HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")
# Valid IPv4 octet values, keyed by number of digits.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values of a social security number.
SOCIAL_SECURITY_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Match a number only if it is not part of a word or a longer number.
LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """A PII detection pattern and its pseudonymisation function.

    ``pattern`` must define a group named ``value``. It only runs on lines that match the cheaper ``hint`` regex.
    """

    kind: str
    hint: str
    pattern: str
    pseudonym: Callable[[re.Match, FeistelCipher], str | None]


def luhn_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02d}"


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(characters: str, template: str) -> str:
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in template
    )


def _permute_fields(
    values: list[int], domains: list, cipher: FeistelCipher, tweak: str
) -> list[int] | None:
    """Permute the values jointly as one mixed-radix number. Return None if any value is outside its domain."""
    if any(value not in domain for value, domain in zip(values, domains)):
        return None
    number, size = 0, 1
    for value, domain in zip(values, domains):
        number = number + domain.index(value) * size
        size = size * len(domain)
    number = cipher.permute(number, size, tweak)
    permuted = []
    for domain in domains:
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted


def _pseudonymise_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the card network) and a valid Luhn checksum."""
    number = _strip_separators(match["value"])
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + cipher.respell(number[1:-1], [digits], f"card {number[0]}")
    return _restore_separators(payload + luhn_digit(payload), match["value"])


def _pseudonymise_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = _strip_separators(match["value"])
    country = number[:2]
    check_digits = number[2:4]
    account = number[4:]
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.respell(account, ALPHANUMERIC, f"iban {country}")
    return _restore_separators(
        country + iban_check_digits(country, account) + account, match["value"]
    )


def _pseudonymise_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute at most the last ten digits, so a number maps consistently with or without its country code."""
    number = _strip_separators(match["value"])
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = max(len(number) - 10, match["value"].startswith("+"))
    return _restore_separators(
        number[:prefix_len] + cipher.respell(number[prefix_len:], [digits], "phone"),
        match["value"],
    )


def _pseudonymise_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    fields = _permute_fields(
        [*map(int, match["value"].split("-"))], SOCIAL_SECURITY_FIELDS, cipher, "ssn"
    )
    return fields and "{:03d}-{:02d}-{:04d}".format(*fields)


def _pseudonymise_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match["value"].split(".")
    widths = [len(octet) for octet in octets]
    fields = _permute_fields(
        [*map(int, octets)], [OCTETS[width] for width in widths], cipher, f"ip {widths}"
    )
    return fields and ".".join(map(str, fields))


def _pseudonymise_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    try:
        day = date(int(match["year"]), int(match["month"]), int(match["day"]))
    except ValueError:
        return None
    day = FIRST_DAY + timedelta(
        cipher.permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
    )
    fields = sorted(("year", "month", "day"), key=match.start)
    return _restore_separators(
        "".join(f"{getattr(day, field):02d}" for field in fields), match["value"]
    )


def _pseudonymise_day_first_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a DD/MM/YYYY date, cycle-walking until the day exceeds 12 so it cannot parse as MM/DD/YYYY."""
    pseudonym = _pseudonymise_date(match, cipher)
    while pseudonym and int(pseudonym[:2]) <= 12:
        pseudonym = _pseudonymise_date(match.re.match(pseudonym), cipher)
    return pseudonym


def _pseudonymise_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Permute the local part case-insensitively, preserving the original casing and the domain."""
    local_part, domain = match["value"].split("@")
    permuted = cipher.respell(
        local_part.lower(), ALPHANUMERIC, f"email {domain.lower()}"
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(permuted, local_part)
        )
        + "@"
        + domain
    )


def _pseudonymise_secret(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a secret, mapping hex to hex and non-hex to non-hex to avoid pseudonym collisions."""

    def detect_alphabets(secret: str) -> tuple[str, ...] | None:
        if not set(secret) & set(digits):
            return None
        return next(
            (
                (hex_digits,)
                for hex_digits in HEXADECIMAL
                if set(secret) <= set(hex_digits)
            ),
            ALPHANUMERIC,
        )

    secret, alphabets = match["value"], detect_alphabets(match["value"])
    while alphabets:
        secret = cipher.respell(secret, alphabets, "secret")
        if detect_alphabets(secret) == alphabets:
            return secret
    return None


def _with_boundaries(pattern: str) -> str:
    return f"{LEFT_BOUNDARY}(?P<value>{pattern}){RIGHT_BOUNDARY}"


YEAR = r"(?P<year>(?:19|20)\d\d)"
MONTH = r"(?P<month>\d\d)"
DAY = r"(?P<day>\d\d)"

# Ordered by priority: the earlier format takes precedence when matches overlap.
PII_FORMATS = (
    PiiFormat(
        "secret",
        r"[:=]",
        r"""(?i:token|secret|passw(?:or)?d|key)["']? ?[:=] ?["']?(?P<value>[\w+/-]{12,4096})""",
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        r"[_-]|AKIA",
        r"\b(?:AKIA|gh[pousr]_|sk-|xox[bp]-)(?P<value>[\w-]{16,4096})",
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        r"""["']""",
        r"""["'](?P<value>[0-9a-f]{32,128}|[0-9A-F]{32,128})["']""",
        _pseudonymise_secret,
    ),
    PiiFormat(
        "email",
        "@",
        r"(?P<value>[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]\d\d",
        _with_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"\d{4}",
        _with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ip_address",
        r"\d\.\d",
        _with_boundaries(r"(?:\d{1,3}\.){3}\d{1,3}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "social_security",
        r"\d-\d",
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "date",
        r"\d{4}",
        rf"{LEFT_BOUNDARY}(?P<value>{YEAR}[-/]{MONTH}[-/]{DAY})(?:(?=T\d)|{RIGHT_BOUNDARY})",
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        r"\d\.\d",
        _with_boundaries(rf"{DAY}\.{MONTH}\.{YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date", r"\d/\d", _with_boundaries(f"{MONTH}/{DAY}/{YEAR}"), _pseudonymise_date
    ),
    PiiFormat(
        "date",
        r"\d/\d",
        _with_boundaries(f"{DAY}/{MONTH}/{YEAR}"),
        _pseudonymise_day_first_date,
    ),
    PiiFormat(
        "phone",
        r"\d{4}",
        _with_boundaries(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        r"\+\d",
        _with_boundaries(r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"),
        _pseudonymise_phone,
    ),
)

# Every valid value of every format contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True, order=True)
class PiiMatch:
    start: int
    end: int
    kind: str
    pseudonym: str


def find_pii(text: str, cipher: FeistelCipher) -> Iterator[PiiMatch]:
    """Yield the valid, non-overlapping PII matches in a text, ordered by position."""
    prefilter, end = re.compile(PREFILTER_PATTERN), 0
    while candidate := prefilter.search(text, end):
        start = text.rfind("\n", 0, candidate.start()) + 1
        end = text.find("\n", candidate.start())
        end = len(text) if end < 0 else end
        yield from sorted(_find_pii_in_line(text[start:end], start, cipher))


def _find_pii_in_line(line: str, offset: int, cipher: FeistelCipher) -> list[PiiMatch]:
    """Return the valid PII matches in a line, masking each one so that later patterns cannot overlap it."""
    pii_matches = []

    def record_and_mask(pii_format: PiiFormat, match: re.Match) -> str:
        if not (pseudonym := pii_format.pseudonym(match, cipher)):
            return match[0]
        pii_matches.append(
            PiiMatch(
                offset + match.start("value"),
                offset + match.end("value"),
                pii_format.kind,
                pseudonym,
            )
        )
        return "\0" * len(match[0])

    for pii_format in PII_FORMATS:
        if re.search(pii_format.hint, line, re.ASCII):
            line = re.sub(
                pii_format.pattern,
                partial(record_and_mask, pii_format),
                line,
                flags=re.ASCII,
            )
    return pii_matches
