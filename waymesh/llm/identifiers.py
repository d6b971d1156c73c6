"""Pattern-based detection of personally identifiable information (PII)."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Detector(NamedTuple):
    """A detector for one PII type. Matches are leftmost and non-overlapping, and those failing `valid` are dropped.

    `hint` is a cheap RE2 prefilter that must match every text containing a valid match. `canonical` normalises
    different spellings of an entity to the same value.
    """

    kind: str
    hint: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    canonical: Callable[[str], str]


class Mention(NamedTuple):
    kind: str
    start: int
    end: int
    entity: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# These patterns run in linear time on long character runs: a candidate email local part is consumed even if no
# domain follows, and an IP address match never starts in the middle of a number.
_EMAIL = r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

DETECTORS = (
    Detector("email", "@", re.compile(_EMAIL), lambda text: "@" in text, str.lower),
    Detector("ip", r"[0-9]\.[0-9]+\.[0-9]", re.compile(_IP), _is_ip_address, str),
    Detector(
        "card",
        "(?:[0-9][ -]?){14}",
        re.compile(_CARD),
        _is_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        re.compile(_PHONE),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
        _extract_digits,
    ),
)


def build_name_detector(kind: str, names: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for a list of names, such as people or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return Detector(
        kind,
        "",
        re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE),
        bool,
        str.lower,
    )


def find_mentions(text: str, detectors: Sequence[Detector]) -> list[Mention]:
    """Return the mentions in `text`, sorted by start offset and then detector order. Offsets are in code points."""
    mentions = (
        Mention(
            detector.kind,
            *match.span(),
            f"{detector.kind}:{detector.canonical(match[0])}",
        )
        for detector in detectors
        for match in detector.pattern.finditer(text)
        if detector.valid(match[0])
    )
    return sorted(mentions, key=lambda mention: mention.start)
