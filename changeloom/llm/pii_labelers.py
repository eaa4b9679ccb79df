"""PII candidate extraction and the weak labeling functions that vote on each candidate."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, IBAN country
# codes, street suffixes, given names and family names.
TOP_LEVEL_DOMAINS = _word_set(
    "com org net edu gov io co info eu us uk ca au de at ch fr be es mx it nl br in jp"
)
CARD_ISSUER_PREFIXES = tuple(
    "4 51 52 53 54 55 22 23 24 25 26 27 34 35 36 37 38 6011 62 65".split()
)
CALLING_CODES = tuple(
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 91".split()
)
IBAN_COUNTRY_CODES = _word_set(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
)
STREET_SUFFIXES = _word_set(
    "street st avenue ave road rd lane drive boulevard blvd court place square way"
)
GIVEN_NAMES = _word_set(
    "ahmed alice ana andrea anna antonio barbara bob carlos carmen charles claire daniel david "
    "elena elizabeth emily emma fatima francisco hans isabel jacques james jane javier jean "
    "jennifer john jorge jose joseph juan julia karen klaus laura linda lucia luis manuel maria "
    "marie mark martin mary michael michel miguel mohammed monika nathalie olivia patricia paul "
    "pedro peter petra philippe pierre priya richard robert sabine sarah sophie stefan susan "
    "thomas ursula wei william wolfgang"
)
FAMILY_NAMES = _word_set(
    "anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia "
    "gonzalez hernandez jackson johnson jones khan kim kumar lee lopez martin martinez meyer "
    "miller moore moreau mueller nguyen patel perez rodriguez sanchez schmidt schneider singh "
    "smith taylor wagner wang weber williams wilson zhang"
)
# Context keywords that typically precede each kind of PII, or a non-PII value.
EMAIL_CUES = _word_set("email mail mailto contact write reach courriel correo")
HOST_CUES = _word_set("ip host client login logged visitor address")
CARD_CUES = _word_set("card visa mastercard amex credit debit paid karte carte tarjeta")
PHONE_CUES = _word_set(
    "phone tel telephone mobile cell call fax dial contact telefon teléfono"
)
ID_CUES = _word_set("ssn social security taxpayer")
BANK_CUES = _word_set("iban account bank transfer konto compte cuenta")
ADDRESS_CUES = _word_set("address lives live living resides home ship deliver")
NAME_CUES = _word_set(
    "mr mrs ms dr prof dear name named signed regards patient herr frau mme señor"
)
NON_PII_CUES = _word_set(
    "version release build isbn order invoice serial sku part ticket section"
)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def extract_words(value: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", value.lower())


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost mailbox@domain spans, anchoring on @ for linear time on very long words."""
    min_start = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text):
        start = min_start + len(text[min_start : domain.start()].rstrip(MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _make_regex_finder(
    pattern: str, group: int = 0
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (match.span(group) for match in re.finditer(pattern, text))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    return bool(re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", value))


def _make_prefix_check(prefixes: tuple[str, ...]) -> Callable[[str], bool | None]:
    """Build a check that returns None for a known prefix and False otherwise.

    Many numbers match a known prefix by chance, so only a mismatch counts as evidence.
    """
    return lambda value: None if extract_digits(value).startswith(prefixes) else False


def _is_listed_name(value: str) -> bool:
    given_name, family_name = extract_words(value)
    return given_name in GIVEN_NAMES or (
        family_name in FAMILY_NAMES and given_name not in NAME_CUES
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        trigger: An RE2 prefilter pattern that matches every text containing a candidate.
        find: Yields the (start, end) offsets of the candidates in a text.
        cues: Keywords that indicate PII when they appear just before a candidate.
        well_formed: Strict format or checksum validator, if the kind has one.
        listed: Gazetteer lookup for the value; returns None when inconclusive.
    """

    name: str
    trigger: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    cues: frozenset[str]
    well_formed: Callable[[str], bool] | None = None
    listed: Callable[[str], bool | None] | None = None


# Well-formed candidates of these kinds bypass the classifier and are always reported.
BASE_KINDS = (
    PiiKind(
        "email",
        "@",
        _find_emails,
        EMAIL_CUES,
        lambda value: True,
        lambda value: value.rpartition(".")[2].lower() in TOP_LEVEL_DOMAINS,
    ),
    PiiKind(
        "ip",
        "[0-9]",
        _make_regex_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        HOST_CUES,
        _is_ipv4,
    ),
    PiiKind(
        "card",
        "[0-9]",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9]){11,}+"),
        CARD_CUES,
        _is_card,
        _make_prefix_check(CARD_ISSUER_PREFIXES),
    ),
    PiiKind(
        "phone",
        "[0-9]",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        PHONE_CUES,
        lambda value: 9 <= len(extract_digits(value)) <= 15,
        _make_prefix_check(CALLING_CODES),
    ),
)
KINDS = (
    *BASE_KINDS,
    PiiKind(
        "spelled_email",
        r"[\[(]at[\])]",
        _make_regex_finder(
            r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
        ),
        EMAIL_CUES,
        lambda value: True,
        lambda value: extract_words(value)[-1] in TOP_LEVEL_DOMAINS,
    ),
    PiiKind(
        "ipv6",
        "[0-9]",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        HOST_CUES,
        _is_ipv6,
    ),
    PiiKind(
        "local_phone",
        "[0-9]",
        _make_regex_finder(
            r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        PHONE_CUES,
        lambda value: bool(re.match("[2-9]..[2-9]", extract_digits(value))),
    ),
    PiiKind(
        "ssn",
        "[0-9]",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        ID_CUES,
        _is_ssn,
    ),
    PiiKind(
        "iban",
        "[0-9]",
        _make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        BANK_CUES,
        _is_iban,
        lambda value: value[:2] in IBAN_COUNTRY_CODES,
    ),
    PiiKind(
        "address",
        "[0-9]",
        _make_regex_finder(r"(?<!\S)[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b"),
        ADDRESS_CUES,
        listed=lambda value: not STREET_SUFFIXES.isdisjoint(extract_words(value)[1:]),
    ),
    PiiKind(
        "name",
        "[A-Z][a-z]+ [A-Z][a-z]",
        _make_regex_finder(r"\b(?=([A-Z][a-z]+ [A-Z][a-z]+)\b)", group=1),
        NAME_CUES,
        listed=_is_listed_name,
    ),
)


class Candidate(NamedTuple):
    """A text span that may be PII, with its surrounding context words."""

    kind: PiiKind
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]


def find_candidates(text: str, kind: PiiKind) -> Iterator[Candidate]:
    for start, end in kind.find(text):
        before = extract_words(text[max(start - CONTEXT_CHARS, 0) : start])[
            -CONTEXT_WORDS:
        ]
        after = extract_words(text[end : end + CONTEXT_CHARS])[:CONTEXT_WORDS]
        yield Candidate(kind, start, end, text[start:end], before, after)


def _vote_from_check(check: Callable[[str], bool | None] | None, value: str) -> int:
    return {True: YES, None: ABSTAIN, False: NO}[check and check(value)]


def by_format(candidate: Candidate) -> int:
    return _vote_from_check(candidate.kind.well_formed, candidate.value)


def by_placeholder(candidate: Candidate) -> int:
    """Vote NO on placeholder values: a repeated digit or word, or sequential digits."""
    compact = re.sub(r"\W", "", candidate.value)
    return NO if re.fullmatch(r"(\d|\D{2,40}?)\1++|0?1234567890?", compact) else ABSTAIN


def by_gazetteer(candidate: Candidate) -> int:
    return _vote_from_check(candidate.kind.listed, candidate.value)


def by_cue(candidate: Candidate) -> int:
    return ABSTAIN if candidate.kind.cues.isdisjoint(candidate.before) else YES


def by_impersonal_cue(candidate: Candidate) -> int:
    return ABSTAIN if NON_PII_CUES.isdisjoint(candidate.before) else NO


LABELERS = (by_format, by_placeholder, by_gazetteer, by_cue, by_impersonal_cue)
