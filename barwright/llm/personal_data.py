"""Detect and redact personal data (PII) using pattern matching, validation and context scoring.

Every pattern runs in time linear in the text length, even on very long runs of digits or letters.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.llm.batches import map_texts
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release serial order invoice isbn sku tracking".split()
)

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double>>"

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]
Span = tuple[str, int, int, float]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
)
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. ``score`` is the base score before context adjustment."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    cues: str
    needs_digit: bool = True


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``(doc_id, spans)`` for each input row, including duplicate rows and null ids.

    Span offsets are in code points, end exclusive. Spans are sorted by kind in ``RECOGNIZERS``
    order, then by start, and different kinds may overlap. The default ``min_score`` reports every
    validated email address, IP address, card number, international phone number and IBAN;
    lower-confidence kinds require a nearby context word. Null and empty texts have no spans, texts
    are never truncated, other columns are ignored, and empty input returns an empty result.
    """

    def scan_batch(batch: pa.RecordBatch) -> list[list]:
        return [[spans_in(text, min_score) for text in batch["text"].to_pylist()]]

    return map_texts(docs, ["doc_id"], scan_batch, SPANS_SCHEMA)


def redact_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Like ``find_personal_data``, but add ``redacted`` text with spans replaced by ``<kind>``."""

    def redact_batch(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].to_pylist()
        spans = [spans_in(text, min_score) for text in texts]
        return [spans, list(map(_redact_spans, texts, spans))]

    return map_texts(docs, ["doc_id"], redact_batch, f"{SPANS_SCHEMA}, redacted string")


def spans_in(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the validated spans in ``text`` that score at least ``min_score``."""
    has_digit = _DIGIT.search(text)
    return [
        (recognizer.kind, start, end, score)
        for recognizer in RECOGNIZERS
        if has_digit or not recognizer.needs_digit
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
        and (score := _score_span(recognizer, text, start, end)) >= min_score
    ]


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_LETTERS.findall(context.lower()))
    bonus = 0 if context_words.isdisjoint(recognizer.cues.split()) else CONTEXT_BONUS
    penalty = (
        0
        if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        else NEGATIVE_CONTEXT_PENALTY
    )
    return round(min(1.0, recognizer.score + bonus - penalty), 2)


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans into the one that starts first."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _make_regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain, then scanning backwards for the local part.

    Trying every word as a local part would take quadratic time.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans.

    A match with spaces may include the next word, so trailing groups are dropped until the checksum
    passes or only one group remains.
    """
    position = 0
    while match := _IBAN.search(text, position):
        number = match[0]
        while " " in number and not _passes_mod_97(number):
            number = number.rpartition(" ")[0]
        position = match.start() + len(number)
        yield match.start(), position


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_reserved
    except ipaddress.AddressValueError:
        return False


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _passes_mod_97(number: str) -> bool:
    compact = number.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(digits) % 97 == 1


def _has_phone_length(number: str) -> bool:
    return 9 <= len(_DIGIT.findall(number)) <= 15


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_IP_CONTEXT_WORDS = "ip address host client login from"
_PHONE_CONTEXT_WORDS = "phone tel telephone mobile call fax telefon téléphone teléfono"

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_addresses,
        bool,
        0.85,
        "mail email contact write courriel correo",
        needs_digit=False,
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _passes_luhn,
        0.7,
        "card credit debit visa mastercard amex karte carte tarjeta",
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _has_phone_length,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        _passes_mod_97,
        0.8,
        "iban bank account konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        _is_ipv6,
        0.5,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_valid_ssn,
        0.3,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+(-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
        ),
        _has_phone_length,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)
