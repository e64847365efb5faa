"""PII formats, with rules for detection, validation and format-preserving pseudonymization."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, digits

from logtide.llm.feistel import FeistelCipher

# Start offset, end offset and allowed values of one field in an identifier.
Field = tuple[int, int, Sequence[str]]

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_OCTETS_BY_WIDTH = {
    width: [str(n) for n in range(256) if len(str(n)) == width] for width in (1, 2, 3)
}


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier format whose ``fields`` are permuted as one mixed-radix integer. Other characters are preserved."""

    kind: str
    pattern: re.Pattern
    fields: Callable[[str], list[Field]]
    is_valid: Callable[[str], bool] = bool

    def replace(self, match: re.Match, cipher: FeistelCipher) -> str | None:
        value = match[0]
        if not self.is_valid(value):
            return None
        fields, number = self.fields(value), 0
        for start, end, choices in fields:
            number = number * len(choices) + choices.index(value[start:end].lower())

        def decode(number: int) -> str:
            chars = list(value)
            for start, end, choices in reversed(fields):
                number, index = divmod(number, len(choices))
                chars[start:end] = (
                    choices[index].upper() if value[start].isupper() else choices[index]
                )
            return "".join(chars)

        domain_size = math.prod(len(choices) for _, _, choices in fields)
        return decode(
            cipher.permute(
                number,
                domain_size,
                self.kind,
                lambda candidate: self.is_valid(decode(candidate)),
            )
        )


@dataclass(frozen=True)
class DateFormat:
    """A date format for 1900 to 2099. The day offset is permuted, so a date's pseudonym is consistent across layouts."""

    pattern: re.Pattern
    layout: str
    least_day: int = 1
    kind = "date"

    def replace(self, match: re.Match, cipher: FeistelCipher) -> str | None:
        month = (
            int(match["month"])
            if match["month"].isdigit()
            else _SHORT_MONTHS.index(match["month"][:3]) + 1
        )
        try:
            parsed_date = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            return None
        if not _FIRST_DAY <= parsed_date < _END_DAY or parsed_date.day < self.least_day:
            return None

        def is_valid_day(number: int) -> bool:
            return (_FIRST_DAY + timedelta(number)).day >= self.least_day

        offset = cipher.permute(
            (parsed_date - _FIRST_DAY).days,
            (_END_DAY - _FIRST_DAY).days,
            self.kind,
            is_valid_day,
        )
        new_date = _FIRST_DAY + timedelta(offset)
        return self.layout.format(
            year=new_date.year,
            month=new_date.month,
            day=new_date.day,
            name=_MONTHS[new_date.month - 1],
        )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _digit_fields(start: int) -> Callable[[str], list[Field]]:
    """Build a field extractor for the digits from index ``start`` onward. A negative index counts from the end."""
    return lambda value: [
        (pos, pos + 1, digits) for pos, char in enumerate(value) if char.isdigit()
    ][start:]


def _octet_fields(address: str) -> list[Field]:
    return [
        (*octet.span(1), _OCTETS_BY_WIDTH[len(octet[1])])
        for octet in re.finditer(r"0*(\d+)", address)
    ]


def _hex_fields(address: str) -> list[Field]:
    """Return the hex digit fields of every group except the first, which identifies the address type.

    Digits map to digits and letters to letters. Leading zeros are preserved and never introduced, so an address
    gets the same pseudonym however it is abbreviated.
    """
    fields = []
    for group in re.finditer(r"[:-]0*+(\w+)", address):
        for pos in range(*group.span(1)):
            allowed_digits = digits[1:] if pos == group.start(1) else digits
            fields.append(
                (pos, pos + 1, allowed_digits if address[pos].isdigit() else "abcdef")
            )
    return fields


def _mailbox_fields(address: str) -> list[Field]:
    """Return the fields of an email's local part. Each character keeps its alphabet; unsupported ones are skipped."""
    local_part = enumerate(address.partition("@")[0])
    return [
        (pos, pos + 1, alphabet)
        for pos, char in local_part
        for alphabet in _ALPHABETS
        if char.lower() in alphabet
    ]


def passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(number)))
    )
    return sum(product // 10 + product % 10 for product in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    iban = account.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ip_address(address: str) -> bool:
    return all(int(octet) < 256 for octet in address.split("."))


def is_ipv6_address(address: str) -> bool:
    """Validate an IPv6 address. Values without digits, such as ``feed::add::bed``, are treated as words and rejected."""
    try:
        IPv6Address(address)
    except AddressValueError:
        return False
    return bool(_extract_digits(address))


def is_hardware_address(address: str) -> bool:
    """Reject MAC candidates with only letters (broadcast or placeholder) or only hyphenated digits (a timestamp)."""
    return bool(_extract_digits(address)) and not address.replace("-", "").isdigit()


def _compile_standalone(
    pattern: str, then: str = r"(?![A-Za-z0-9]|\.\d)"
) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word, number or dotted number."""
    return re.compile(rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern}){then}", re.ASCII)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_SHORT_MONTH = f"(?P<month>{'|'.join(_SHORT_MONTHS)})"
_HEX = "[0-9A-Fa-f]"
# Global, unique local and link-local addresses with at least three explicit groups.
_IPV6 = rf"(?:[23]{_HEX}|[Ff][C-Ec-e]){_HEX}{{2}}(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?"
_MAC = rf"{_HEX}{{2}}(?<!\b{_HEX}{{2}}[:-]..)([:-]){_HEX}{{2}}(?:\1{_HEX}{{2}}){{4}}(?!\1{_HEX}{{2}}\b)"
_CARD = r"[2-6]\d{12,18}|[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?)"
_NORTH_AMERICAN_PHONE = r"\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1 \d{3} \d{3}[ -]\d{4}"
_OTHER_PHONE = r"\+[2-9]\d(?:[ -]?\d){6,13}"
_MAILBOX_CHAR = "[A-Za-z0-9À-ÖØ-öø-ž_.%+-]"
_EMAIL = rf"(?<!{_MAILBOX_CHAR}){_MAILBOX_CHAR}{{1,64}}@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"

FORMATS = (
    IdentifierFormat("email", re.compile(_EMAIL), _mailbox_fields),
    IdentifierFormat(
        "iban", _compile_standalone(_IBAN), _digit_fields(0), passes_mod_97
    ),
    IdentifierFormat("card", _compile_standalone(_CARD), _digit_fields(1), passes_luhn),
    IdentifierFormat(
        "ssn",
        _compile_standalone(r"\d{3}-\d\d-\d{4}"),
        _digit_fields(0),
        is_social_security_number,
    ),
    IdentifierFormat(
        "ip",
        _compile_standalone(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _octet_fields,
        is_ip_address,
    ),
    IdentifierFormat("ipv6", _compile_standalone(_IPV6), _hex_fields, is_ipv6_address),
    IdentifierFormat(
        "mac", _compile_standalone(_MAC), _hex_fields, is_hardware_address
    ),
    IdentifierFormat(
        "phone", _compile_standalone(_NORTH_AMERICAN_PHONE), _digit_fields(-10)
    ),
    IdentifierFormat("phone", _compile_standalone(_OTHER_PHONE), _digit_fields(2)),
    DateFormat(
        _compile_standalone(f"{_YEAR}-{_MONTH}-{_DAY}", then=r"(?!\d)"),
        "{year}-{month:02}-{day:02}",
    ),
    DateFormat(
        _compile_standalone(f"{_YEAR}/{_MONTH}/{_DAY}"), "{year}/{month:02}/{day:02}"
    ),
    DateFormat(
        _compile_standalone(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), "{day:02}.{month:02}.{year}"
    ),
    DateFormat(
        _compile_standalone(f"{_MONTH}/{_DAY}/{_YEAR}"), "{month:02}/{day:02}/{year}"
    ),
    # Day-first dates are only unambiguous when the day is above 12, so they are permuted within that subset.
    DateFormat(
        _compile_standalone(f"{_DAY}/{_MONTH}/{_YEAR}"),
        "{day:02}/{month:02}/{year}",
        least_day=13,
    ),
    DateFormat(
        _compile_standalone(f"{_DAY} {_MONTH_NAME} {_YEAR}"), "{day} {name} {year}"
    ),
    DateFormat(
        _compile_standalone(f"{_MONTH_NAME} {_DAY}, {_YEAR}"), "{name} {day}, {year}"
    ),
    DateFormat(
        _compile_standalone(f"{_DAY} {_SHORT_MONTH} {_YEAR}"), "{day} {name:.3} {year}"
    ),
    DateFormat(
        _compile_standalone(f"{_SHORT_MONTH} {_DAY}, {_YEAR}"),
        "{name:.3} {day}, {year}",
    ),
    DateFormat(
        _compile_standalone(f"{_DAY}/{_SHORT_MONTH}/{_YEAR}"),
        "{day:02}/{name:.3}/{year}",
    ),
    DateFormat(
        _compile_standalone(f"{_DAY}-{_SHORT_MONTH}-{_YEAR}"),
        "{day:02}-{name:.3}-{year}",
    ),
)
