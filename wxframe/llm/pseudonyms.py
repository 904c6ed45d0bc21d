"""Replacing personal data by pseudonyms of the same format.

Numbers, addresses and dates are recognised, validated where they have a check (card numbers,
account numbers, calendar dates, address ranges) and put through a keyed Feistel permutation of
all values of their format. The same value gets the same pseudonym in every document, different
values stay different, and checks still hold. Without the key the original can't be told.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What is looked for, tried from top to bottom at each place of a text.
FORMATS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+",
    "credential": r"\bAKIA[0-9A-Z]{12,}\b|\b[0-9a-f]{32,64}\b|(?i:\b(?:password|passwd|secret|token|api_?key))\s*[=:]\s*[^\s\"',;]+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?![\w-])|(?<![\w+])\+\d{8,15}\b",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in FORMATS.items()))
#: Each format alone, in the same order.
SINGLE = {kind: re.compile(pattern) for kind, pattern in FORMATS.items()}
#: Groups that card numbers are written in. Digits in such groups are one number, valid or not.
CARD_GROUPS = re.compile(r"(?<!\d)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{13,19})(?!\d)")
#: Phone numbers without a prefix. Other plain groups of digits are prices, years or counts.
AREA_NUMBER = re.compile(r"[2-9]\d\d([ .-])\d{3}\1\d{4}")
#: A text without any of these holds nothing that the formats match.
MARKS = re.compile("[0-9@=:]")
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permuted(value: int, left: int, right: int, key: bytes, tweak: str, rounds: int = 8) -> int:
    """``value`` under a keyed Feistel permutation of the numbers below ``left * right``."""
    a, b = divmod(value, right)
    for i in range(rounds):
        other = a if i % 2 else b
        digest = hashlib.blake2b(f"{tweak}/{i}/{other}".encode(), key=key[:64], digest_size=16).digest()
        if i % 2:
            b = (b + int.from_bytes(digest)) % right
        else:
            a = (a + int.from_bytes(digest)) % left
    return a * right + b


def permuted_text(text: str, key: bytes, tweak: str) -> str:
    """Letters and digits of ``text`` exchanged within their kind, everything else in place."""
    kinds = [next((k for k in (DIGITS, LOWER, UPPER) if c in k), None) for c in text]
    places = [i for i, k in enumerate(kinds) if k]
    if not places:
        return text
    sizes = [len(kinds[i]) for i in places]
    value = 0
    for i, size in zip(places, sizes):
        value = value * size + kinds[i].index(text[i])
    half = len(places) // 2
    value = permuted(value, prod(sizes[:half]), prod(sizes[half:]), key, f"{tweak}/{sizes}")
    out = list(text)
    for i, size in zip(reversed(places), reversed(sizes)):
        value, at = divmod(value, size)
        out[i] = kinds[i][at]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits and letters replaced in order by ``digits``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _date(found: str, key: bytes) -> str | None:
    parts = [int(x) for x in re.split(r"\D", found)]
    iso = found[4:5] == "-"
    month_first = not iso and parts[1] > 12
    year, month, day = parts if iso else (parts[2], *((parts[0], parts[1]) if month_first else (parts[1], parts[0])))
    try:
        number = dt.date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= number <= LAST_DAY:
        return None
    number -= FIRST_DAY
    while True:  # walk the cycle to the next date in range that reads in the same order
        number = permuted(number, 271, 271, key, "date")
        if number <= LAST_DAY - FIRST_DAY:
            new = dt.date.fromordinal(number + FIRST_DAY)
            if not month_first or new.day > 12:
                break
    if iso:
        return new.isoformat()
    a, b = (new.month, new.day) if month_first else (new.day, new.month)
    mark = next(c for c in found if not c.isdigit())
    return f"{a:02}{mark}{b:02}{mark}{new.year}" if len(found) == 10 else f"{a}{mark}{b}{mark}{new.year}"


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The pseudonym of ``found``, or None where it is no valid value of its kind."""
    plain = re.sub(r"[^0-9A-Za-z]", "", found)
    if kind == "date":
        return _date(found, key)
    if kind == "ip":
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255:
            return None
        value = permuted(int.from_bytes(bytes(parts)), 1 << 16, 1 << 16, key, kind)
        return ".".join(map(str, value.to_bytes(4)))
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        body = permuted_text(plain[:-1], key, kind)
        return _refill(found, body + luhn_digit(body))
    if kind == "iban":
        if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        body = permuted_text(plain[4:], key, kind)
        return _refill(found, plain[:2] + _iban_check(plain[:2], body) + body)
    if kind == "phone":
        if not 8 <= len(plain) <= 15 or (found[0] not in "+(0" and not AREA_NUMBER.fullmatch(found)):
            return None
        if found[0] == "0":
            return _refill(found, "0" + permuted_text(plain[1:], key, kind))
        while True:  # walk the cycle to the next number that is written like this one
            new = _refill(found, plain := permuted_text(plain, key, kind))
            if new[0] in "+(" or AREA_NUMBER.fullmatch(new):
                return new
    if kind == "credential" and (m := re.match(r"\w+\s*[=:]\s*", found)):
        return m[0] + permuted_text(found[m.end() :], key, kind)
    return permuted_text(found, key, kind)


def valid_at(text: str, start: int, end: int, kind: str, key: bytes) -> tuple[int, str] | None:
    """End and pseudonym of the longest valid value of a kind at ``start`` that ends at ``end`` or a separator before."""
    ends = [end]
    if kind in ("iban", "card") or (kind == "phone" and text[start] in "+(0"):
        ends += [i for i in range(end - 1, start, -1) if text[i] in " -."]
    for stop in ends:
        m = SINGLE[kind].match(text, start, stop)
        if not m or m.end() != stop:
            continue
        if kind == "phone" and any(
            (card := CARD_GROUPS.match(text, i)) and card.end() > stop and pseudonym("card", card[0], key)
            for i in range(start + 1, stop)
        ):
            continue  # would take the first groups of a card number
        if (name := pseudonym(kind, m[0], key)) is not None:
            return stop, name
    return None


def replaced(text: str, key: bytes) -> tuple[str, Counter]:
    """``text`` with every value replaced, and how many of each kind were.

    A match can take in what stands next to a number, such as the expiry date after a card
    number. So where its check fails, shorter numbers are tried, then the formats further down,
    then what starts at its next group.
    """
    counts: Counter = Counter()
    out: list[str] = []
    kinds = list(FORMATS)
    copied = at = failed = 0
    while m := PATTERN.search(text, at):
        start, found = m.start(), None
        for kind in kinds[kinds.index(m.lastgroup) :]:
            if kind == "phone" and (m.lastgroup == "date" or (start < failed or m.lastgroup == "ip") and text[start] not in "+(0"):
                continue  # an impossible date or address, or the rest of a number that failed
            here = m if kind == m.lastgroup else SINGLE[kind].match(text, start)
            if here and (found := valid_at(text, start, here.end(), kind, key)):
                break
        if found:
            out += text[copied:start], found[1]
            copied = at = found[0]
            counts[kind] += 1
            continue
        failed = max(failed, m.end())
        whole = m if m.lastgroup == "date" else CARD_GROUPS.match(text, start)
        at = whole.end() if whole else next((i for i in range(start + 1, m.end()) if text[i] in " -"), m.end())
    return "".join(out) + text[copied:], counts


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Every row of ``docs`` with pseudonyms in ``text``, ``n_private`` and ``private_kinds``.

    ``private_kinds`` maps each kind found to its number. Texts without such values, empty and
    NULL ones stay as they are, and so do numbers and dates whose check fails: an order number of
    16 digits is no card number. A phone number starts with ``+``, ``0`` or a bracket or is written
    in groups of 3, 3 and 4 digits. Other columns are kept; rows are neither moved nor dropped.
    The pseudonyms are as safe as ``key`` is secret; an empty one is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = hashlib.sha256(key.encode()).digest()

    @pandas_udf("text string, kinds map<string,long>")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        rows = [replaced(t, secret) if t and MARKS.search(t) else (t, {}) for t in texts]
        return pd.DataFrame([(t, dict(kinds)) for t, kinds in rows], columns=["text", "kinds"])

    found = docs.withColumn("text", rewrite(F.col("text").cast("string")))
    return found.withColumns(
        {
            "text": F.col("text")["text"],
            "n_private": F.coalesce(F.aggregate(F.map_values(F.col("text")["kinds"]), F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)),
            "private_kinds": F.col("text")["kinds"],
        }
    )
