"""Finding and redacting personal data by expanding anchors.

One Aho-Corasick pass finds characters and words that personal data cannot do
without: at-signs, plus signs, digits, schemes, and words that announce a secret.
From each anchor a parser of its kind expands to the boundaries and validates
what it has found.  Text without anchors is never looked at again.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.texts import per_text
from goldleaf.sources.tables import read_source

Span = tuple[int, int]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login", "secret", "social", "ipv6")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Lengths of international bank account numbers by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,28}")


def cased(*phrases: str) -> list[str]:
    """Phrases as they are written within a sentence, at its start, in titles and in capitals."""
    return [form(phrase) for phrase in phrases for form in (str.lower, str.capitalize, str.title, str.upper)]


# Words that announce an account number, and what follows them.
ACCOUNT_CUES = cased("account number", "account no", "acct no", "account #", "acct #")
ACCOUNT = re.compile(r"\.?(?: is)?[ :#]{0,3}([0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
# Social security numbers, found by their first hyphen: no part is all zeros, and some areas were never given out.
SOCIAL = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9]|-[0-9])")
SOCIAL_CUES = [*cased("ssn", "social security number", "social security no"), "Social Security number"]
SOCIAL_PLAIN = re.compile(r"\.?(?: is)?[ :#]{0,3}"
                          r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![A-Za-z0-9])")
# Longest form of an IPv6 address: eight groups of four digits, the last two perhaps an IPv4 address.
IPV6_LENGTH = 45
IPV6_CHARACTERS = frozenset("0123456789abcdefABCDEF:.")
# Words that announce a secret, and what follows them.
SECRET_CUES = ("password", "Password", "PASSWORD", "passwd", "secret", "Secret", "SECRET", "token", "Token", "TOKEN",
               "api_key", "API_KEY", "apikey", "api-key")
SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9_+/=.~-]{8,})")
# Access key ids: a fixed prefix, then 16 capitals or digits.
KEY_CUES = ("AKIA", "ASIA")
KEY = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])")
# User and password in front of a host.
LOGIN = re.compile(r"://([^\s/@:?#]+:[^\s/@?#]+)@")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


# Each parser takes the text, the anchor's place and the end of the last match of
# its kind.  It returns start and end of what it consumed and whether that is valid.
Parsed = tuple[int, int, bool] | None


def email(text: str, at: int, done: int) -> Parsed:
    start = at
    while start > done and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def ip(text: str, at: int, done: int) -> Parsed:
    found = ADDRESS.match(text, at)
    if not found:
        return None
    parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
    return at, found.end(), all(len(part) < 4 and int(part) < 256 for part in parts)


def card(text: str, at: int, done: int) -> Parsed:
    found = CARD.match(text, at)
    if not found:
        return None
    digits = digits_in(found[0])
    return at, found.end(), 16 <= len(digits) <= 19 and luhn(digits)


def phone(text: str, at: int, done: int) -> Parsed:
    found = PHONE.match(text, at)
    return (at, found.end(), 8 <= len(digits_in(found[0])) <= 15) if found else None


def iban(text: str, at: int, done: int) -> Parsed:
    """An international account number whose check digits hold, its length given by its country."""
    found = IBAN.match(text, at)
    if not found or at > 0 and text[at - 1].isalnum():
        return None
    end, left = at, IBAN_LENGTHS[text[at:at + 2]]
    while left and end < found.end():
        left -= text[end] != " "
        end += 1
    if left or text[end:end + 1].isalnum():
        return None
    number = text[at:end].replace(" ", "")
    digits = "".join(str(int(c, 36)) for c in number[4:] + number[:4])
    return (at, end, True) if int(digits) % 97 == 1 else None


def social(text: str, at: int, done: int) -> Parsed:
    start = at - 3
    if start < done or start > 0 and (text[start - 1].isalnum() or text[start - 1] in "-+."):
        return None
    found = SOCIAL.match(text, start)
    return (start, found.end(), True) if found else None


def ipv6(text: str, at: int, done: int) -> Parsed:
    """An address of at least three groups around a colon; shorter ones are mostly code or times."""
    start, end = at, at + 1
    while start > done and at - start <= IPV6_LENGTH and text[start - 1] in IPV6_CHARACTERS:
        start -= 1
    while end < len(text) and end - at <= IPV6_LENGTH and text[end] in IPV6_CHARACTERS:
        end += 1
    if start > 0 and text[start - 1].isalnum() or text[end:end + 1].isalnum():
        return None
    address = text[start:end].rstrip(".")
    if address.endswith(":") and not address.endswith("::"):
        address = address[:-1]
    if sum(map(bool, address.split(":"))) < 3:
        return None
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None
    return start, start + len(address), True


def following(pattern: re.Pattern, cue: int = 0) -> Callable[[str, int, int], Parsed]:
    """A parser for what follows a cue of ``cue`` characters: the pattern's group, or all of it."""
    def parse(text: str, at: int, done: int) -> Parsed:
        found = pattern.match(text, at + cue)
        return (*found.span(pattern.groups), True) if found else None

    return parse


def anchors() -> ahocorasick.Automaton:
    """Anchor strings, each with its length and the parsers to try."""
    table: dict[str, list] = {"@": [("email", email)], "+": [("phone", phone)], "://": [("login", following(LOGIN))]}
    table |= {digit: [("ip", ip), ("card", card)] for digit in "0123456789"}
    table |= {"-": [("social", social)], ":": [("ipv6", ipv6)]}
    table |= {country + digit: [("account", iban)] for country in IBAN_LENGTHS for digit in "0123456789"}
    table |= {cue: [("account", following(ACCOUNT, len(cue)))] for cue in ACCOUNT_CUES}
    table |= {cue: [("social", following(SOCIAL_PLAIN, len(cue)))] for cue in SOCIAL_CUES}
    table |= {cue: [("secret", following(SECRET, len(cue)))] for cue in SECRET_CUES}
    table |= {cue: [("secret", following(KEY))] for cue in KEY_CUES}
    automaton = ahocorasick.Automaton()
    for anchor, parsers in table.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


_anchors = anchors()


def find_spans(text: str) -> dict[str, list[Span]]:
    """Start and end of all personal data by kind, in order and without overlaps within a kind."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    runs = {"ip": -1, "card": -1}
    for last, (length, parsers) in _anchors.iter(text):
        at = last - length + 1
        for kind, parse in parsers:
            if at < done[kind]:
                continue
            if kind in runs:
                # A run of digits is tried from its first digit only: what fails there fails from all others.
                inside = runs[kind] == at - 1 and done[kind] != at
                runs[kind] = at
                if inside:
                    continue
            parsed = parse(text, at, done[kind])
            if parsed:
                start, end, valid = parsed
                done[kind] = end
                if valid:
                    spans[kind].append((start, end))
    return spans


def listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, counts of the base kinds, base_sha256 (digest of their spans)
    and spans (``kind:start:end``, in code points, comma-joined), one row per
    input row.  Null and empty texts hold none; other columns are ignored.
    """
    def describe(text: bytes | None) -> tuple:
        spans = find_spans((text or b"").decode("utf-8", "replace"))
        base = listed(spans, BASE_KINDS)
        return (*(len(spans[kind]) for kind in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(),
                listed(spans, KINDS))

    return per_text(docs, describe, ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
                    + ", base_sha256 string, spans string")


def redacted(text: str) -> str:
    """The text with a tag such as ``[EMAIL]`` for each piece of personal data; overlapping ones share the first's."""
    out, done = [], 0
    found = sorted((start, -end, kind) for kind, spans in find_spans(text).items() for start, end in spans)
    for start, end, kind in found:
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, -end)
    return "".join(out) + text[done:] if found else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; null texts stay null and all other columns as they are."""
    def replace(text: bytes | None) -> tuple:
        return (None if text is None else redacted(text.decode("utf-8", "replace")),)

    rest = [c for c in docs.columns if c != "text"]
    carried = docs.select(F.struct(*rest).alias("doc_id"), "text")
    return per_text(carried, replace, "text string").select("doc_id.*", "text").select(docs.columns)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, accounts, logins and secrets in all documents."""
    return find_personal_data(read_source(spark, data_dir, "documents"))
