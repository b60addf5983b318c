"""Secrets in text: known forms, and random strings found by token efficiency.

Assignments, access keys and long hexadecimal runs have fixed patterns.
Other secrets are random strings.  A byte-pair vocabulary packs language into
long tokens but needs a token for every one or two random characters, so a
long string with few characters per token is suspect.  Identifiers, digests
named as such and encoded words are excluded first.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import tiktoken
from pyspark.sql import DataFrame

from askwell.llm.texts import map_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Not secrets: UUIDs, words joined by separators or capitals, and digests that follow their algorithm's name.
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
DIGEST_NAME = re.compile(r"(?:md5|sha-?[0-9]{1,3}|blake2[bs]?|crc32|integrity|checksum)[^A-Za-z0-9]{1,3}$", re.I)

# How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _classes(found: str) -> int:
    return sum(bool(re.search(c, found)) for c in ("[0-9]", "[a-z]", "[A-Z]"))


def _known(text: str, start: int, found: str) -> bool:
    if UUID.fullmatch(found) or DIGEST_NAME.search(text, max(0, start - 16), start):
        return True
    parts = re.findall(r"[A-Za-z]+|[0-9]+", found)
    words = re.findall(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}", found)
    return len(parts) <= len(found) / 5 and sum(map(len, words)) > 0.7 * len(found)


def spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float = 2.0) -> list[tuple[str, int, int]]:
    """``kind, start, end`` (code points, end exclusive) by start, then kind.

    A random string is reported where no fixed pattern covers it.
    """
    base = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    base += [("access", *m.span()) for m in ACCESS.finditer(text)]
    base += [("hex", *m.span()) for m in HEX.finditer(text)]
    base.sort(key=lambda s: s[1])
    found, passed, covered = list(base), 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while passed < len(base) and base[passed][1] < end:
            covered = max(covered, base[passed][2])
            passed += 1
        if start < covered or _classes(m[0]) < 2 or _known(text, start, m[0]):
            continue
        if len(m[0]) < chars_per_token * len(encoding.encode_ordinary(m[0])):
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    chars_per_token: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Spans of secrets in every whole text, with a count for each base kind.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is the digest
    of the base kinds' part of that list.  A null or empty text has none.
    ``vocabulary_path`` must be readable on every worker and defaults to the
    ranks file in the folder that TOKENIZER_DIR names.
    """

    def joined(found: list[tuple[str, int, int]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)

    def make():
        encoding = vocabulary(vocabulary_path or default_vocabulary())

        def of(raw: bytes) -> tuple:
            found = spans(raw.decode(), encoding, chars_per_token)
            base = [s for s in found if s[0] in BASE_KINDS]
            counts = [sum(s[0] == k for s in base) for k in BASE_KINDS]
            return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(found)

        return of

    counts = ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    return map_texts(docs, make, f"{counts}, base_sha256 string, spans string", id_col, text_col)
