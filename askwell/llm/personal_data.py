"""Personal data by anchor expansion.

An Aho-Corasick automaton walks each text once and stops at anchors: at-signs,
address schemes, plus signs, digits and cue words such as "iban".  At each
anchor a small parser for that kind expands to the left and right, finds the
exact bounds and validates the value (number ranges, digit counts, check
sums).  Text without anchors costs nothing beyond the walk.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame

from askwell.llm.texts import map_texts

# Spans of these kinds follow fixed patterns; url and account are the cues' own.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
# A web address names a person when it carries a login or leads to a profile.
PERSONAL_URL = re.compile(
    r"://(?:[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+|[A-Za-z0-9.-]+/(?:~|(?:users?|u|in|profile|people)/)[\w.-]+)[^\s\"'<>]*"
)
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*$")
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "social security", "tax id", "customer id")
ACCOUNT = re.compile(r"(?:\s*(?:number|no\.?|nr\.?|id|#|:|=|is))*\s*([A-Za-z]{0,4}[0-9][A-Za-z0-9 -]{4,40}[0-9])", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _valid_ip(found: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in found.split(".")))


def _valid_card(found: str) -> bool:
    digits = _digits(found)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _valid_phone(found: str) -> bool:
    return 9 <= len(_digits(found)) <= 15


def _valid_account(found: str) -> bool:
    """An IBAN must satisfy its check digits; another number needs six digits."""
    plain = found.replace(" ", "").replace("-", "").upper()
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return len(_digits(plain)) >= 6


def anchors() -> ahocorasick.Automaton:
    """The automaton; cue words are matched in lower, upper and title case."""
    found = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "url"), *((d, "number") for d in string.digits)):
        found.add_word(sign, (kind, len(sign)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``kind, start, end`` (code points, end exclusive), by kind, then start.

    Spans of one kind never overlap.  A candidate that fails validation is
    dropped and the search goes on behind it.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys((*KINDS, "number"), 0)  # where the next candidate of a kind may start

    def take(kind: str, pattern: re.Pattern, at: int, valid) -> None:
        if at >= done[kind] and (m := pattern.match(text, at)):
            done[kind] = m.end()
            if valid(m[0]):
                found[kind].append(m.span())

    last_sign = 0
    for last, (kind, length) in automaton.iter(text):
        at = last + 1 - length
        if kind == "number":
            if at >= done["number"]:
                done["number"] = DIGITS.match(text, at).end()
                take("ip", IP, at, _valid_ip)
                take("card", CARD, at, _valid_card)
        elif kind == "phone":
            take("phone", PHONE, at, _valid_phone)
        elif kind == "email":
            left = text[max(done["email"], last_sign) : at]
            start = at - len(left) + len(left.rstrip(LOCAL_PART))
            last_sign = at + 1
            if start < at and (m := DOMAIN.match(text, at)):
                done["email"] = m.end()
                found["email"].append((start, m.end()))
        elif kind == "url":
            if at >= done["url"] and (scheme := SCHEME.search(text, max(done["url"], at - 12), at)) and (m := PERSONAL_URL.match(text, at)):
                done["url"] = m.end()
                found["url"].append((scheme.start(), m.end()))
        elif at >= done["account"] and (m := ACCOUNT.match(text, last + 1)) and _valid_account(m[1]):
            done["account"] = m.end(1)
            found["account"].append(m.span(1))
    return [(k, *s) for k in KINDS for s in found[k]]


def joined(found: Iterator[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, with a count for each base kind.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is the digest
    of the base kinds' part of that list, to compare runs cheaply.  A null or
    empty text has no spans.
    """

    def make():
        automaton = anchors()

        def of(raw: bytes) -> tuple:
            found = spans(raw.decode(), automaton)
            base = [s for s in found if s[0] in BASE_KINDS]
            counts = [sum(s[0] == k for s in base) for k in BASE_KINDS]
            return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(found)

        return of

    counts = ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    return map_texts(docs, make, f"{counts}, base_sha256 string, spans string", id_col, text_col)
