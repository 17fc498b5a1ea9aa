"""Replace personal data in texts with pseudonyms of the same format.

Candidates are validated first: card numbers and IBANs by their check digits,
dates by the calendar, addresses by their range. A keyed Feistel permutation
then maps each value to another valid value of its format, so equal values stay
equal across documents, different values stay different, and who has the key can
turn them back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices

ROUNDS = 8
#: Days from 1900 to 2099, those up to the 12th of a month and later ones apart: "05/03" can be read in two ways, "31/12" can't.
_DAYS = [[n for n in range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()) if (date.fromordinal(n).day > 12) == late] for late in (False, True)]
#: Calling codes of one and two digits; all others have three.
_SHORT_CODES = """1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58
60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98""".split()

_EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9](?:[\w.+-]*[A-Za-z0-9])?(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", re.ASCII)
_NUMBERS = re.compile(
    r"""(?<![\w.+-])(?:
      (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w-]|\.\d)
    | (?P<date>\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w-]|\.\d)
    | (?P<social>\d{3}-\d\d-\d{4})(?![\w-]|\.\d)
    | (?P<phone>\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3,4}[ -]?\d{3,4}|\+\d\d[ ]\d(?:[ ]\d\d){4})(?![\w-]|\.\d)
    | (?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d)
    | (?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
    )""",
    re.ASCII | re.VERBOSE,
)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` inverts it.

    The Feistel network works on the next even number of bits; results outside
    the range are permuted again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            seed = right if not back else left
            drawn = blake2b(f"{kind}:{size}:{i}:{seed}".encode(), key=key, digest_size=-(-half // 8)).digest()
            drawn = int.from_bytes(drawn, "big") & mask
            left, right = (right, left ^ drawn) if not back else (right ^ drawn, left)
        value = left << half | right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """Check digit of a card number without one."""
    doubled = (int(x) * (2 - i % 2) for i, x in enumerate(reversed(digits)))
    return -sum(x - 9 * (x > 9) for x in doubled) % 10


def _refill(shape: str, digits: str) -> str:
    """Put digits into the places of the digits of ``shape``."""
    left = iter(digits)
    return "".join(next(left) if x.isdigit() else x for x in shape)


def _digits(text: str) -> str:
    return "".join(x for x in text if x.isdigit())


def _card(found: str, change: Callable[[int, int], int]) -> str | None:
    body, check = _digits(found)[:-1], _digits(found)[-1]
    if str(_luhn(body)) != check or not int(body):
        return None
    new = str(change(int(body), 10 ** len(body))).zfill(len(body))
    return _refill(found, new + str(_luhn(new)))


def _phone(found: str, change: Callable[[int, int], int]) -> str | None:
    """The calling code stays."""
    digits = _digits(found)
    code = next((x for x in (digits[:1], digits[:2]) if x in _SHORT_CODES), digits[:3])
    number = digits[len(code) :]
    if not 7 <= len(number) <= 14:
        return None
    return _refill(found, code + str(change(int(number), 10 ** len(number))).zfill(len(number)))


def _social(found: str, change: Callable[[int, int], int]) -> str | None:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    rank = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(change(rank, 898 * 99 * 9999), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(found: str, change: Callable[[int, int], int]) -> str | None:
    parts = found.split(".")
    if any(int(x) > 255 or x != str(int(x)) for x in parts):
        return None
    return ".".join(map(str, change(int.from_bytes(map(int, parts), "big"), 1 << 32).to_bytes(4, "big")))


def _date(found: str, change: Callable[[int, int], int]) -> str | None:
    """A date gets the same pseudonym in every spelling."""
    mark = found[4] if found[4] == "-" else found[2]
    parts = [int(x) for x in found.split(mark)]
    year, month, day = parts if mark == "-" else parts[::-1]
    swapped = mark == "/" and month > 12
    month, day = (day, month) if swapped else (month, day)
    try:
        day = date(year, month, day)
    except ValueError:
        return None
    days = _DAYS[day.day > 12]
    place = bisect_left(days, day.toordinal())
    if place == len(days) or days[place] != day.toordinal():
        return None
    new = date.fromordinal(days[change(place, len(days))])
    return new.strftime({"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y" if swapped else "%d/%m/%Y"}[mark])


def _iban_check(country: str, body: str) -> str:
    return f"{98 - int(''.join(str(int(x, 36)) for x in f'{body}{country}00')) % 97:02}"


def _iban(found: str, change: Callable[[int, int], int]) -> str | None:
    plain = found.replace(" ", "")
    country, check, body = plain[:2], plain[2:4], plain[4:]
    digits = _digits(body)
    if not digits or _iban_check(country, body) != check:
        return None
    body = _refill(body, str(change(int(digits), 10 ** len(digits))).zfill(len(digits)))
    left = iter(country + _iban_check(country, body) + body)
    return "".join(x if x == " " else next(left) for x in found)


def _email(found: str, change: Callable[[int, int], int]) -> str:
    """Letters stay letters of their case, digits stay digits, other characters stay."""
    ranges = [(ord("0"), 10) if x.isdigit() else (ord("a"), 26) if x.islower() else (ord("A"), 26) if x.isupper() else (ord(x), 1) for x in found]
    value, size = 0, 1
    for x, (base, n) in zip(found, ranges):
        value, size = value * n + ord(x) - base, size * n
    value = change(value, size)
    out = []
    for base, n in reversed(ranges):
        value, place = divmod(value, n)
        out.append(chr(base + place))
    return "".join(reversed(out))


_KINDS = {"card": _card, "phone": _phone, "social": _social, "address": _address, "date": _date, "iban": _iban, "email": _email}


@lru_cache(100_000)
def pseudonym(kind: str, found: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if it is not valid; ``back`` turns a pseudonym into the value."""
    return _KINDS[kind](found, lambda value, size: permute(value, size, key, kind, back))


def replace_personal(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end of each replaced value in the old text."""
    found = [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
    found += [(m.start(), m.end(), m.lastgroup) for m in _NUMBERS.finditer(text)]
    parts, places, done = [], [], 0
    for start, end, kind in sorted(found):
        new = pseudonym(kind, text[start:end], key, back) if start >= done else None
        if new is not None:
            parts += [text[done:start], new]
            places.append((kind, start, end))
            done = end
    return "".join([*parts, text[done:]]), places


def pseudonymise(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text`` and ``found``, the kind and place of each value replaced.

    Places count characters of the old text. NULL texts stay NULL and empty ones
    empty. Repeated rows each give a row; other columns are ignored, and an empty
    table stays empty. Whoever has ``key`` can turn pseudonyms back.
    """
    place = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            done = [(None, []) if x is None else replace_personal(x, key) for x in batch.column(1).to_pylist()]
            places = [[dict(zip(("kind", "start", "end"), p)) for p in x[1]] for x in done]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in done], pa.string()), pa.array(places, pa.list_(place))], ["id", "text", "found"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
    return in_batches(rows).mapInArrow(run, T.StructType([rows.schema["id"]]).add("text", T.StringType()).add("found", T.ArrayType(found)))
