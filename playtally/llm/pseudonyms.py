"""Format-preserving pseudonymisation of PII: numeric identifiers, dates and e-mail addresses.

Each value that passes format validation is replaced using a keyed permutation of all valid values
of that format. The mapping is therefore one-to-one and consistent across documents, without a
lookup table or a shuffle.
"""

import re
from contextlib import suppress
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from playtally.llm.batches import with_computed_columns
from playtally.llm.feistel import FeistelCipher

MONTHS = (
    "January February March April May June July August September October November December"
).split()
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(MONTHS, start=1)}
FULL_MONTH, SHORT_MONTH = (
    "|".join([*names, *map(str.upper, names)]) for names in (MONTHS, MONTH_NUMBERS)
)
# Maps each date regex to its output format. The first pattern that yields a valid date is used.
DATE_FORMATS = {
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)": "{year}-{month:02}-{day:02}",
    r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)": "{year}/{month:02}/{day:02}",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})": "{month:02}/{day:02}/{year}",
    r"(?P<day>\d\d)/(?P<month>\d\d?)/(?P<year>\d{4})": "{day:02}/{month:02}/{year}",
    r"(?P<month>\d\d)-(?P<day>\d\d)-(?P<year>\d{4})": "{month:02}-{day:02}-{year}",
    r"(?P<day>\d\d)-(?P<month>\d\d)-(?P<year>\d{4})": "{day:02}-{month:02}-{year}",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})": "{day:02}.{month:02}.{year}",
    rf"(?P<month>{FULL_MONTH}) (?P<day>\d\d?), (?P<year>\d{{4}})": "{name} {day}, {year}",
    rf"(?P<month>{SHORT_MONTH}) (?P<day>\d\d?), (?P<year>\d{{4}})": "{name:.3} {day}, {year}",
    rf"(?P<day>\d\d?) (?P<month>{FULL_MONTH}) (?P<year>\d{{4}})": "{day} {name} {year}",
    rf"(?P<day>\d\d?) (?P<month>{SHORT_MONTH}) (?P<year>\d{{4}})": "{day} {name:.3} {year}",
}
MIN_IBAN_LENGTH = 15
# Countries whose IBANs end in a full group of four, keyed by IBAN length. The length is the only
# way to distinguish the last group from a following word such as EUR or BIC.
IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
FULL_GROUP_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in IBAN_LENGTHS.items()
)
GENERIC_IBAN_PATTERN = (
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
)
# Valid area, group and serial values of a US social security number.
SSN_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

PATTERNS_BY_KIND = {
    "iban": f"{FULL_GROUP_IBAN_PATTERN}|{GENERIC_IBAN_PATTERN}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d(?:[ ()-]{0,2}\d){7,14}"
    ),
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": re.sub(r"\?P<\w+>", "?:", "|".join(DATE_FORMATS)),
}
EMAIL_PATTERN = r"(?u:(?<![\w.+-])(?P<email>[\w.+-]{1,64}+@[\w-]+(?:\.[\w-]+)+))"
NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS_BY_KIND.items()
)
# A number must not be part of a word or a decimal, but may be followed by a time (e.g. T12:00).
CANDIDATE_REGEX = re.compile(
    rf"{EMAIL_PATTERN}|(?<![A-Za-z\d])(?<!\d\.)(?:{NUMBER_PATTERN})(?:(?=T\d)|(?![A-Za-z\d]|\.\d))",
    re.ASCII,
)
PREFILTER_REGEX = re.compile(r"[0-9@]")
ALPHANUMERIC_REGEX = re.compile(r"[0-9A-Za-z]")

OUTPUT_SCHEMA = "text string, n_replaced int, replaced array<struct<start:int, end:int, kind:string>>"


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise PII in ``text``, adding the count ``n_replaced`` and the spans ``replaced``.

    Covers card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4
    addresses, calendar dates from 1900 to 2099, and the local part of e-mail addresses. Pseudonyms
    pass the same validation and preserve punctuation; invalid values are left unchanged. Spans are
    zero-based, end-exclusive character offsets into the output text.

    Rows are processed independently, so duplicate rows and null ids pass through. Null or empty
    text is unchanged. Other columns are preserved unless they share an output column's name.
    """
    return _apply_cipher(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key. Dates get their format's usual zero padding."""
    return _apply_cipher(docs, FeistelCipher(key, inverse=True))


def _apply_cipher(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = make_valid_utf8(col("text").cast("string"))
    return with_computed_columns(
        docs, text, partial(_rewrite_batch, cipher), OUTPUT_SCHEMA
    )


def _rewrite_batch(cipher: FeistelCipher, texts: pa.Array) -> tuple:
    rewritten, spans = zip(*(rewrite_pii(text, cipher) for text in texts.to_pylist()))
    return rewritten, list(map(len, spans)), spans


def rewrite_pii(
    text: str | None, cipher: FeistelCipher
) -> tuple[str | None, list[tuple[int, int, str]]]:
    """Return the text with valid PII replaced, and each replacement's (start, end, kind) span."""
    if not text or not PREFILTER_REGEX.search(text):
        return text, []
    parts, spans = [], []
    input_offset = output_offset = search_offset = 0
    while match := CANDIDATE_REGEX.search(text, search_offset):
        replacement = PERMUTATIONS[match.lastgroup](match[0], cipher)
        if replacement is None:
            search_offset = match.start() + 1
            continue
        start = output_offset + match.start() - input_offset
        output_offset = start + len(replacement)
        parts += text[input_offset : match.start()], replacement
        spans.append((start, output_offset, match.lastgroup))
        input_offset = search_offset = match.end()
    return "".join([*parts, text[input_offset:]]), spans


def _strip_formatting(value: str) -> str:
    return "".join(ALPHANUMERIC_REGEX.findall(value)).lower()


def _restore_formatting(value: str, symbols: str) -> str:
    """Apply the punctuation and letter case of ``value`` to ``symbols``."""
    chars = iter(symbols)
    return ALPHANUMERIC_REGEX.sub(
        lambda match: next(chars).upper() if match[0].isupper() else next(chars), value
    )


def _luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted_digits) % 10)


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    number = _strip_formatting(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    network = number[0]
    payload = network + cipher.symbols(number[1:-1], f"card/{network}")
    return _restore_formatting(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    iban = _strip_formatting(value)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        len(iban) < MIN_IBAN_LENGTH
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = cipher.symbols(account, f"iban/{country}")
    return _restore_formatting(
        value, country + _iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in domain for part, domain in zip(parts, SSN_DOMAINS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, SSN_DOMAINS, "ssn"))


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the last ten digits, so a number maps the same with or without its country code."""
    if value.startswith("+0"):
        return None
    number = _strip_formatting(value)
    prefix_len = max(len(number) - 10, value.startswith("+"))
    return _restore_formatting(
        value, number[:prefix_len] + cipher.symbols(number[prefix_len:], "phone")
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = list(map(int, parts))
    domains = [OCTETS_BY_WIDTH[len(part)] for part in parts]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.choices(octets, domains, "ipv4")))


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date, cycle-walking until the result parses back in the same format.

    For example, a day-first 03/04 would be parsed as month-first, so it is permuted again.
    """
    if not (parsed := _parse_date(value)):
        return None
    date_format, day_index = parsed
    while True:
        day_index = cipher.number(day_index, len(DATE_ORDINALS), "date")
        permuted = date.fromordinal(DATE_ORDINALS[day_index])
        month_name = MONTHS[permuted.month - 1]
        formatted = date_format.format(
            year=permuted.year, month=permuted.month, day=permuted.day, name=month_name
        )
        if _parse_date(formatted) == (date_format, day_index):
            return formatted.upper() if value.isupper() else formatted


def _parse_date(value: str) -> tuple[str, int] | None:
    """Return the format and ``DATE_ORDINALS`` index of the first valid, in-range parse, or None."""
    for pattern, date_format in DATE_FORMATS.items():
        if match := re.fullmatch(pattern, value):
            month = MONTH_NUMBERS.get(match["month"][:3].title()) or int(match["month"])
            with suppress(ValueError):
                parsed_date = date(int(match["year"]), month, int(match["day"]))
                return date_format, DATE_ORDINALS.index(parsed_date.toordinal())
    return None


def _permute_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, _, domain = value.partition("@")
    if not (symbols := _strip_formatting(local_part)):
        return None
    return f"{_restore_formatting(local_part, cipher.symbols(symbols, f'email/{domain.lower()}'))}@{domain}"


PERMUTATIONS = {
    "email": _permute_email,
    "iban": _permute_iban,
    "card": _permute_card,
    "ssn": _permute_ssn,
    "phone": _permute_phone,
    "ipv4": _permute_ipv4,
    "date": _permute_date,
}
