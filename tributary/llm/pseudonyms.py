"""Pseudonyms for personal numbers, dates and addresses that keep their format."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
FOUND = "text string, found array<struct<kind: string, pseudonym: string>>"


def feistel(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network that is walked until it is back in the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        if back:
            left, right = right, left
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            mixed = blake2b(b"%d:%d:%d" % (i, size, right), key=key, digest_size=(half + 7) // 8).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        if back:
            left, right = right, left
        value = left << half | right
        if value < size:
            return value


def _digits(text: str, key: bytes, back: bool) -> str:
    """Permute the digits of ``text`` and leave all other characters in place."""
    digits = "".join(filter(str.isdigit, text))
    if not digits:
        return text
    new = iter(str(feistel(int(digits), 10 ** len(digits), key, back)).zfill(len(digits)))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _check_digit(digits: str) -> int:
    """The digit that makes a payment card number valid."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if not 13 <= len(digits) <= 19 or int(digits[-1]) != _check_digit(digits[:-1]):
        return None
    new = _digits(text[:-1], key, back)
    return new + str(_check_digit("".join(filter(str.isdigit, new))))


def _iban_number(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country if c.isalnum()))


def _iban(text: str, key: bytes, back: bool) -> str | None:
    country, check, account = text[:2], text[2:4], text[4:]
    if (_iban_number(country, account) * 100 + int(check)) % 97 != 1:
        return None
    new = _digits(account, key, back)
    return f"{country}{98 - _iban_number(country, new) * 100 % 97:02d}{new}"


def _phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays."""
    country = re.match(r"\+\d{1,3}[ .(-]+|", text)[0]
    rest = text[len(country):]
    return country + _digits(rest, key, back) if 7 <= sum(map(str.isdigit, rest)) <= 14 else None


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    new = feistel(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _social(text: str, key: bytes, back: bool) -> str | None:
    """Area, group and serial number are permuted within the values that are ever issued."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    index = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(feistel(index, 898 * 99 * 9999, key, back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _written(day: date) -> tuple[bool, bool, bool]:
    """What shows in how a day is written: one-digit day or month, and a day that can be no month."""
    return day.day < 10, day.month < 10, day.day > 12


def _date(text: str, key: bytes, back: bool) -> str | None:
    """A day of 1900 to 2099; the same day in any format gets the same day.

    The year is first or last.  Where it is last, the day is before the month
    unless that is no date.  The new day has as many digits as the old one and
    can be read in the same order, so that it can be restored.
    """
    first, mark, second, third = re.match(r"(\d+)([-/.])(\d+)[-/.](\d+)", text).groups()
    orders = ["Ymd"] if len(first) == 4 else ["dmY", "mdY"]
    for order in orders:
        parts = dict(zip(order, (first, second, third)))
        try:
            was = date(int(parts["Y"]), int(parts["m"]), int(parts["d"]))
        except ValueError:
            continue
        if not FIRST_DAY <= was <= LAST_DAY:
            return None
        new = was
        while new is was or _written(new) != _written(was):
            new = FIRST_DAY + timedelta(feistel((new - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, back))
        values = {"Y": new.year, "m": new.month, "d": new.day}
        return mark.join(str(values[c]).zfill(len(parts[c])) for c in order)
    return None


def _email(text: str, key: bytes, back: bool) -> str:
    """Letters and digits before the @ are permuted as one number; dots, signs and the domain stay."""
    name, _, domain = text.lower().partition("@")
    value, size = 0, 1
    for c in name:
        base = 10 if c.isdigit() else 26 if c.isalpha() else 1
        value, size = value * base + (int(c) if base == 10 else ord(c) - 97 if base == 26 else 0), size * base
    value, out = feistel(value, size, key, back) if size > 1 else value, []
    for c in reversed(name):
        base = 10 if c.isdigit() else 26 if c.isalpha() else 1
        value, rest = divmod(value, base)
        out.append(str(rest) if base == 10 else chr(97 + rest) if base == 26 else c)
    return f"{''.join(reversed(out))}@{domain}"


#: What is looked for, in this order, with the function that validates and permutes it.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "date": (r"\d{4}([-/.])\d\d?(?:\1)\d\d?|\d\d?([-/.])\d\d?(?:\2)\d{4}", _date),
    "ip": (r"\d{1,3}(?:\.\d{1,3}){3}", _ip),
    "social": (r"\d{3}-\d\d-\d{4}", _social),
    "card": (r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}", _card),
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}", _phone),
}
#: Card numbers in other groups, as 4-6-5; looked for last, since phone numbers beside other digits look alike.
OTHER_CARDS = ("card", r"\d{3,19}(?:[ -]\d{3,19}){0,5}", _card)
NUMBERS = [
    (kind, re.compile(rf"(?<![\w.+-])(?:{pattern})(?![\w-]|\.\d)", re.ASCII), change)
    for kind, pattern, change in [*((kind, *of) for kind, of in KINDS.items()), OTHER_CARDS]
]
#: Characters of a bank account number by country; they tell where one that is printed in groups ends.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
GROUPED = "|".join(rf"(?:{of.replace(' ', '|')})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, of in IBAN_LENGTHS.items())
IBAN = ("iban", re.compile(rf"\b(?=[A-Z]{{2}}\d\d)(?:[A-Z]{{2}}\d\d[A-Z0-9]{{11,30}}|{GROUPED})\b", re.ASCII), _iban)
EMAIL = ("email", re.compile(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"), _email)
#: Numbers of any kind have at least seven characters of this sort in a row.
CANDIDATE = re.compile(r"[+(]?\d[\d ().+/-]{5,}\d")


def pseudonymise(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, list[tuple[str, str]]]:
    """``text`` with its personal values replaced, and the kinds and new values; ``back`` restores them."""
    found: list[tuple[str, str]] = []
    if not text:
        return text, found

    def replace(part: str, kind: str, pattern: re.Pattern, change: Callable) -> str:
        def one(match: re.Match) -> str:
            new = change(match[0], blake2b(kind.encode(), key=key, digest_size=32).digest(), back)
            if new is None:
                return match[0]
            found.append((kind, new))
            return f"\0{len(found) - 1}\0"

        return pattern.sub(one, part)

    marked = text.replace("\0", "\0\0") if "\0" in text else text
    for kind, pattern, change in ([EMAIL] if "@" in text else []) + [IBAN] + (NUMBERS if CANDIDATE.search(text) else []):
        marked = replace(marked, kind, pattern, change)
    restored = re.sub(r"\0(\d*)\0", lambda m: found[int(m[1])][1] if m[1] else "\0", marked) if found or "\0" in text else text
    return restored, found


def pseudonymised(text: Column, key: str) -> Column:
    """A struct per text: the new ``text``, and ``found`` with the kind and pseudonym of each value replaced.

    Payment cards, bank accounts, social security and phone numbers, dates,
    IP and e-mail addresses are replaced where they are valid.  The new value
    depends on ``key`` and the old value alone, so it is the same in every
    document, and who has the key can restore it.  A null text stays null.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf(FOUND)
    def changed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = [pseudonymise(t, secret) for t in texts]
            found = [[{"kind": k, "pseudonym": p} for k, p in f] for _, f in done]
            yield pd.DataFrame({"text": [t for t, _ in done], "found": found}, columns=["text", "found"])

    return changed(text)
