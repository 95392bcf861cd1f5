"""Pseudonymise PII with format-preserving encryption based on a keyed Feistel permutation."""

from __future__ import annotations

import math
import re
import unicodedata
from calendar import monthrange
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.llm.columns import column, with_struct_fields

FEISTEL_ROUNDS = 10
# Dates outside this range are not treated as PII.
YEARS = range(1900, 2100)
# Language -> (pattern for spelled-out dates, full month names).
SPELLED_DATES = {
    "en": (
        r"MONTH \d\d?(?:st|nd|rd|th)?,? \d{4}|\d\d?(?:(?:st|nd|rd|th)(?: of)?)? MONTH,? \d{4}|\d\d?-MONTH-\d{4}",
        "January February March April May June July August September October November December",
    ),
    "de": (
        r"\d\d?\. MONTH \d{4}",
        "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    ),
    "fr": (
        r"(?:1er|\d\d?) MONTH \d{4}",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    ),
    "es": (
        r"\d\d? de MONTH del? \d{4}",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    ),
}
# Language -> month abbreviations, one string per style.
SHORT_MONTHS = {
    "en": (
        "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
        "Jan. Feb. Mar. Apr. May Jun. Jul. Aug. Sep. Oct. Nov. Dec.",
        "Jan Feb Mar Apr May June July Aug Sept Oct Nov Dec",
        "Jan. Feb. Mar. Apr. May June July Aug. Sept. Oct. Nov. Dec.",
        "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC",
    ),
    "de": ("Jan. Feb. Mär. Apr. Mai Jun. Jul. Aug. Sep. Okt. Nov. Dez.",),
    "fr": ("janv. févr. mars avr. mai juin juil. août sept. oct. nov. déc.",),
    "es": ("ene. feb. mar. abr. may. jun. jul. ago. sep. oct. nov. dic.",),
}
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
CARD_NETWORKS = {
    "American Express": r"3[47]\d{13}",
    "Diners Club": r"3[068]\d{12}",
    "Discover": r"(6011|64[4-9]\d|65\d\d)\d{12}",
    "JCB": r"35\d{14}",
    "Mastercard": r"(2[2-7]|5[1-5])\d{14}",
    "UnionPay": r"62\d{14,17}",
    "Visa": r"4\d{12}(\d{3}){0,2}",
    "debit and national networks": r"[2-9]\d{15}",
}
# IBAN length -> country codes that use it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_MONTH_NAMES = {
    pattern.replace(
        "MONTH", f"(?:{'|'.join(map(re.escape, names.split()))})"
    ): names.split()
    for language, (pattern, full_names) in SPELLED_DATES.items()
    for names in (full_names, *SHORT_MONTHS[language])
}
# Email local parts are permuted in chunks of this many characters to keep the run time linear in their length.
_LOCAL_PART_CHUNK_SIZE = 64
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class FormatPreservingCipher:
    """Keyed permutation over the valid values of one format. ``direction`` is 1 to encrypt and -1 to decrypt."""

    key: bytes
    kind: str
    direction: int

    def permute(
        self,
        fields: Sequence,
        domains: Sequence[Sequence],
        is_valid: Callable[[list], bool] = bool,
    ) -> list:
        """Map ``fields``, each drawn from its entry in ``domains``, to another combination that passes ``is_valid``.

        A Feistel network defines a key-dependent ordering of all combinations, and the pseudonym is the next valid
        one in that ordering. The mapping is collision-free and has no fixed points unless only one value is valid.
        """
        domain_size = math.prod(map(len, domains))
        number = 0
        for field, domain in zip(reversed(fields), reversed(domains)):
            number = number * len(domain) + domain.index(field)
        modulus = math.isqrt(domain_size - 1) + 1
        position = self._encrypt(number, modulus)
        while True:
            position = (position + self.direction) % modulus**2
            number = self._decrypt(position, modulus)
            if number < domain_size and is_valid(
                pseudonym := _decode_mixed_radix(number, domains)
            ):
                return pseudonym

    def _encrypt(self, number: int, modulus: int) -> int:
        left, right = divmod(number, modulus)
        for round_index in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                (left + self._noise(round_index, right, modulus)) % modulus,
            )
        return left * modulus + right

    def _decrypt(self, number: int, modulus: int) -> int:
        left, right = divmod(number, modulus)
        for round_index in reversed(range(FEISTEL_ROUNDS)):
            left, right = (
                right - self._noise(round_index, left, modulus)
            ) % modulus, left
        return left * modulus + right

    def _noise(self, round_index: int, half: int, modulus: int) -> int:
        return int.from_bytes(
            blake2b(
                f"{self.kind} {modulus} {round_index} {half}".encode(), key=self.key
            ).digest()
        )


def _decode_mixed_radix(number: int, domains: Sequence[Sequence]) -> list:
    fields = []
    for domain in domains:
        number, index = divmod(number, len(domain))
        fields.append(domain[index])
    return fields


def _substitute_fields(template: str, pattern: str, fields: Sequence) -> str:
    """Replace each match of ``pattern`` in ``template`` with the next field, zero-padded to the match's width."""
    field_iter = iter(fields)
    return re.sub(
        pattern, lambda match: str(next(field_iter)).zfill(len(match[0])), template
    )


def _permute_code(
    value: str,
    cipher: FormatPreservingCipher,
    kept: int,
    is_valid: Callable[[str], object],
) -> str | None:
    """Permute a code's alphanumeric characters from index ``kept`` onwards, preserving case and separators."""
    normalised = re.sub("[^0-9A-Z]", "", value.upper())
    if not is_valid(normalised):
        return None
    prefix = normalised[:kept]
    suffix = normalised[kept:]
    domains = [digits if symbol in digits else ascii_uppercase for symbol in suffix]
    pseudonym = cipher.permute(
        suffix, domains, lambda fields: bool(is_valid(prefix + "".join(fields)))
    )
    return _replace_alphanumerics(value, [*prefix, *pseudonym])


def _replace_alphanumerics(value: str, symbols: Sequence[str]) -> str:
    """Replace the letters and digits in ``value`` with ``symbols``, preserving the case at each position."""
    replacements = map(_safe_lower, symbols)
    char_pairs = ((old, next(replacements) if old.isalnum() else old) for old in value)
    return "".join(
        new if _safe_lower(old) == old else new.upper() for old, new in char_pairs
    )


def _safe_lower(symbol: str) -> str:
    """Lowercase a character only if the result is a single character that round-trips through ``upper()``."""
    return (
        symbol.lower()
        if symbol.lower().upper() == symbol and len(symbol.lower()) == 1
        else symbol
    )


def _get_alphabet(symbol: str) -> str:
    """Return the substitutes for a lowercase letter or digit: same-class characters in its 128-code-point block."""

    def classify(char: str) -> tuple:
        has_uppercase = char.upper() != char and _safe_lower(char.upper()) == char
        return (
            unicodedata.category(char),
            unicodedata.name(char, "")[:4],
            has_uppercase,
            _safe_lower(char) == char,
        )

    if symbol.isascii():
        return digits if symbol.isdigit() else ascii_lowercase
    symbol_class = classify(symbol)
    block_start = ord(symbol) // 128 * 128
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if classify(char) == symbol_class
    )


def _permute_email(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute the letters and digits of the local part case-insensitively, each within its own alphabet."""
    local_part, _, domain = value.partition("@")
    symbols = [_safe_lower(symbol) for symbol in local_part if symbol.isalnum()]
    pseudonym = []
    alphabets = {symbol: _get_alphabet(symbol) for symbol in set(symbols)}
    for offset in range(0, len(symbols), _LOCAL_PART_CHUNK_SIZE):
        chunk, chunk_cipher = symbols[
            offset : offset + _LOCAL_PART_CHUNK_SIZE
        ], replace(cipher, kind=f"{cipher.kind}{offset or ''}")
        pseudonym += chunk_cipher.permute(
            chunk, [alphabets[symbol] for symbol in chunk]
        )
    return (
        f"{_replace_alphanumerics(local_part, pseudonym)}@{domain}" if symbols else None
    )


def _permute_ipv4_address(value: str, cipher: FormatPreservingCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    if max(octets) > 255:
        return None
    return _substitute_fields(
        value,
        r"\d+",
        cipher.permute(octets, [OCTETS_BY_WIDTH[len(str(octet))] for octet in octets]),
    )


def _permute_ipv6_address(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute all groups but the first, preserving widths. Zeros are kept so compressed forms map consistently."""
    try:
        IPv6Address(value)
    except AddressValueError:
        return None
    prefix = value[:4]
    suffix = value[4:]
    group_pattern = "[1-9A-Fa-f][0-9A-Fa-f]*"
    groups = re.findall(group_pattern, suffix)
    if not groups:
        return None
    domains = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    pseudonym = cipher.permute([int(group, 16) for group in groups], domains)
    return prefix + _substitute_fields(
        suffix,
        group_pattern,
        [format(group, "X" if value.isupper() else "x") for group in pseudonym],
    )


def _day_class(month: int, day: int) -> tuple[bool, ...]:
    """Classify a date by the properties that affect its formatting: digit counts and day/month ambiguity."""
    return month < 10, day < 10, day > 12, day < month, day == month


_DAYS_OF_THE_YEAR = [
    (month, day)
    for month in range(1, 13)
    for day in range(1, monthrange(2000, month)[1] + 1)
]
_DAYS_BY_CLASS = {
    day_class: [
        month_day
        for month_day in _DAYS_OF_THE_YEAR
        if _day_class(*month_day) == day_class
    ]
    for day_class in {_day_class(*day) for day in _DAYS_OF_THE_YEAR}
}


def _is_valid_date(year: int, month: int, day: int) -> bool:
    return year in YEARS and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]


def _permute_day(
    year: int, month: int, day: int, cipher: FormatPreservingCipher
) -> dict[str, int] | None:
    """Permute a calendar date within its day class, so it maps to the same pseudonym in every format.

    Swapping a date's day and month also swaps them in the pseudonym, so an ambiguous date such as 11/09/1981 is
    mapped correctly whether it is day-first or month-first. Return None if the date is invalid.
    """
    if not _is_valid_date(year, month, day):
        return None
    field_order, pair = ("ydm", (day, month)) if day < month else ("ymd", (month, day))
    domains = [YEARS, _DAYS_BY_CLASS[_day_class(*pair)]]
    year, pair = cipher.permute(
        [year, pair], domains, lambda fields: _is_valid_date(fields[0], *fields[1])
    )
    return dict(zip(field_order, (year, *pair)))


def _permute_numeric_date(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute a numeric date with the year first or last."""
    numbers = [int(number) for number in re.findall(r"\d+", value)]
    for field_order in ("ymd",) if value[:4].isdigit() else ("mdy", "dmy"):
        if permuted := _permute_day(
            *(numbers[field_order.index(field)] for field in "ymd"), cipher
        ):
            return _substitute_fields(
                value, r"\d+", [permuted[field] for field in field_order]
            )
    return None


def _permute_spelled_date(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute a spelled-out date. Ambiguous month names such as May count as abbreviations only between dashes."""
    candidates = [
        names for pattern, names in _MONTH_NAMES.items() if re.fullmatch(pattern, value)
    ]
    month_names = (
        min(candidates, key=lambda names: len("".join(names)))
        if "-" in value
        else candidates[0]
    )
    month_name = next(word for word in re.split("[ ,-]", value) if word in month_names)
    day, year = map(int, re.findall(r"\d+", value))
    if not (
        permuted := _permute_day(year, month_names.index(month_name) + 1, day, cipher)
    ):
        return None
    ordinal_suffix = {
        1: "st",
        2: "nd",
        3: "rd",
        21: "st",
        22: "nd",
        23: "rd",
        31: "st",
    }.get(permuted["d"], "th")
    template = re.sub(
        r"(?<=\d)(?:st|nd|rd|th)",
        ordinal_suffix,
        value if permuted["d"] == 1 else value.replace("1er", "1"),
    )
    return _substitute_fields(template, r"\d+", [permuted["d"], permuted["y"]]).replace(
        month_name, month_names[permuted["m"] - 1]
    )


def is_card_number(number: str) -> bool:
    """Return whether ``number`` passes the Luhn check and matches a card network's prefix and length."""
    checksum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(number))
    )
    return checksum % 10 == 0 and any(
        re.fullmatch(pattern, number) for pattern in CARD_NETWORKS.values()
    )


def is_iban(account: str) -> bool:
    """Return whether ``account`` meets the minimum IBAN length and passes the mod-97 check."""
    return (
        len(account) >= 15
        and int("".join(str(int(symbol, 36)) for symbol in account[4:] + account[:4]))
        % 97
        == 1
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so it does not match inside a longer word or decimal number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


def _email_pattern(symbol: str) -> str:
    """Build an email regex whose local part is any number of ``symbol``, never spanning three punctuation marks."""
    punctuation = "[.'’-]"
    label = rf"(?:{_SPACED_SYMBOL}|-)++"
    local_part = rf"(?<!{symbol}{punctuation}{{0,2}}){symbol}++(?:{punctuation}{{1,2}}{symbol}++)*+{punctuation}*+"
    return rf"{local_part}@(?:(?:{label}|{_UNSPACED_SYMBOL}++)\.)+(?:[A-Za-z]{{2,}}|\p{{L}}{{2}})"


# These scripts put no space between prose and an address, so a local part must use them exclusively or not at all.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_SPACED_SYMBOL = rf"[[\w%+]--[{_UNSPACED_SCRIPTS}]]"
_UNSPACED_SYMBOL = rf"[\d_{_UNSPACED_SCRIPTS}]"
# A space (regular, no-break, figure, thin or narrow), dot or dash.
_SEPARATOR = r"[ \u00a0\u2007\u2009\u202f.-]"
# Match each country's exact length so a trailing word or number is not mistaken for the IBAN's last group.
_KNOWN_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?:{_SEPARATOR}?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# Lowercase IBANs must use four-character groups, otherwise ordinary words would match.
_GROUPED_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?:{_SEPARATOR}?[0-9A-Z]{{4}}){{{(length - 5) // 4}}}"
    rf"{_SEPARATOR}?[0-9A-Z]{{{(length - 1) % 4 + 1}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_OTHER_IBAN = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
_IBAN_PATTERNS = [
    rf"(?=[A-Za-z]{{2}}\d\d)(?:{pattern})"
    for pattern in (_KNOWN_IBAN, f"(?i:{_GROUPED_IBAN})", _OTHER_IBAN)
]
# Sizes of the digit groups that follow a card number's first four digits.
_CARD_GROUPS = ("4 4 4", "4 4 4 1,3", "4 4 1,3", "6 4,5")
_CARD_PATTERNS = [
    r"[2-9]\d{12,18}",
    *(
        r"[2-9]\d{3}" + "".join(rf"{_SEPARATOR}\d{{{size}}}" for size in groups.split())
        for groups in _CARD_GROUPS
    ),
]
# Dotted dates without zero padding need strict boundaries to avoid matching part of a version number.
_NUMERIC_DATE = r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d\d-\d\d-\d{4}|\d\d\.\d\d\.\d{4}"
_DATE = rf"(?<![0-9A-Za-z])(?:{_NUMERIC_DATE})(?!\d)|" + _with_boundaries(
    r"\d\d?\.(?:\d|1[0-2]|0\d)\.\d{4}"
)
# Global, unique local and link-local addresses.
_IPV6 = r"(?i:(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)"
_PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1(?:[ .-]?\d){10}"
    r"|(?<!\d )\d{3} \d{3}[ -]\d{4}(?! \d)"
)
_INTERNATIONAL_PHONE = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
_SSN = r"(?!000|666|9)...(?!00)..(?!0000)"

# Each entry is (PII kind, regex, function that validates a match and returns its pseudonym).
FORMATS = (
    *(
        (
            "iban",
            _with_boundaries(pattern),
            partial(_permute_code, kept=2, is_valid=is_iban),
        )
        for pattern in _IBAN_PATTERNS
    ),
    *(
        (
            "card",
            _with_boundaries(pattern),
            partial(_permute_code, kept=1, is_valid=is_card_number),
        )
        for pattern in _CARD_PATTERNS
    ),
    (
        "ssn",
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        partial(_permute_code, kept=0, is_valid=re.compile(_SSN).match),
    ),
    (
        "phone",
        _with_boundaries(_PHONE),
        partial(_permute_code, kept=-10, is_valid=re.compile(r"1?\d{10}").fullmatch),
    ),
    (
        "international_phone",
        _with_boundaries(_INTERNATIONAL_PHONE),
        partial(_permute_code, kept=2, is_valid=str.isdigit),
    ),
    ("ip_address", _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4_address),
    ("ipv6_address", _with_boundaries(_IPV6), _permute_ipv6_address),
    ("date", _DATE, _permute_numeric_date),
    (
        "date",
        _with_boundaries(rf"(?=[0-9ADFJMNOS])(?:{'|'.join(_MONTH_NAMES)})"),
        _permute_spelled_date,
    ),
)
_COMPILED_FORMATS = [
    (kind, re.compile(pattern, re.ASCII), permute_fn)
    for kind, pattern, permute_fn in FORMATS
]
_ANY_FORMAT = re.compile(
    f"(?<![0-9A-Za-z])(?={'|'.join(pattern for _, pattern, _ in FORMATS)})", re.ASCII
)
_EMAIL = regex.compile(
    f"{_email_pattern(_SPACED_SYMBOL)}|{_email_pattern(_UNSPACED_SYMBOL)}",
    regex.VERSION1,
)
# Cheap prefilter: every format fits on one line and contains an @, closely spaced digits or a hex group.
_PII_PREFILTER = "@|[0-9][ .()-]{0,3}[0-9]|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]"


def pseudonymise(
    docs: DataFrame, key: bytes, text_column: str = "text", restore: bool = False
) -> DataFrame:
    """Pseudonymise the PII in each text and add ``pii_spans``: (kind, start, end) in code points of the output.

    Email addresses are always replaced. Matches of :data:`FORMATS` are replaced only if they pass checksum, range or
    calendar validation. When valid matches overlap, the longest is used, with ties going to the leftmost. Pseudonyms
    are also valid and preserve separators and, except for spelled-out dates, length. For a given ``key``, the mapping
    is deterministic and collision-free across documents and runs, and needs no lookup table or shuffle. Email
    domains, country codes, the first digit of a card number and the first group of an IPv6 address are preserved.

    ``restore`` with the same key reverses the mapping, unless a number now forms a valid match together with adjacent
    digits. Dates are always restored to the original day, but may lose a month abbreviation or the "er" of "1er".

    Null texts stay null. Null, empty and PII-free texts have no spans. Rows, including duplicates, are processed
    independently.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    result_type = pa.struct([(text_column, pa.string()), ("pii_spans", _SPANS_TYPE)])

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PII_PREFILTER).fill_null(
            False
        )
        rewritten, spans = [], [[]] * len(texts)
        for row_index in pc.indices_nonzero(candidate_mask).to_pylist():
            text, spans[row_index] = pseudonymise_text(
                texts[row_index].as_py(), key, restore
            )
            rewritten.append(text)
        texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array(rewritten, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_TYPE)], result_type.names
        )

    pseudonymise_udf = F.arrow_udf(pseudonymise_batch, from_arrow_type(result_type))
    return with_struct_fields(
        docs, pseudonymise_udf(F.make_valid_utf8(column(text_column).cast("string")))
    )


def pseudonymise_text(
    text: str, key: bytes, restore: bool = False
) -> tuple[str, list[tuple[str, int, int]]]:
    """Pseudonymise a single string and return it with its PII spans. See :func:`pseudonymise`."""
    cipher_factory = partial(
        FormatPreservingCipher, blake2b(key).digest(), direction=-1 if restore else 1
    )
    parts, spans, cursor, length_delta = [], [], 0, 0
    for line in re.finditer(".+", text):
        matches = (
            _resolve_overlaps(
                _find_valid_matches(line[0], cipher_factory), len(line[0])
            )
            if re.search(_PII_PREFILTER, line[0])
            else []
        )
        for start, end, kind, pseudonym in matches:
            start = line.start() + start
            end = line.start() + end
            parts += text[cursor:start], pseudonym
            spans.append(
                (kind, start + length_delta, start + length_delta + len(pseudonym))
            )
            cursor = end
            length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _find_valid_matches(
    line: str, cipher_factory: Callable[[str], FormatPreservingCipher]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for every valid match in a line, including overlapping ones."""
    candidates = (
        [
            ("email", match, _permute_email)
            for match in _EMAIL.finditer(line, overlapped=True)
        ]
        if "@" in line
        else []
    )
    for anchor in _ANY_FORMAT.finditer(line):
        candidates += [
            (kind, pattern.match(line, anchor.start()), permute_fn)
            for kind, pattern, permute_fn in _COMPILED_FORMATS
        ]
    for kind, match, permute_fn in candidates:
        if match and (pseudonym := permute_fn(match[0], cipher_factory(kind))):
            yield *match.span(), kind, pseudonym


def _resolve_overlaps(matches: Iterator[tuple], line_length: int) -> list[tuple]:
    selected, covered = [], bytearray(line_length)
    for start, end, *rest in sorted(
        matches, key=lambda value: (value[0] - value[1], value[0])
    ):
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            selected.append((start, end, *rest))
    return sorted(selected)
