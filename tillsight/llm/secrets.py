"""Find credentials in texts: known shapes by pattern, other random strings by token efficiency.

A vocabulary learned from ordinary text needs few tokens for words and many for random strings.
Long strings of letters and digits with few characters a token are therefore reported, unless they
are digests or identifiers, which are random but not secret.
"""

from __future__ import annotations

import base64
import re

from pyspark.sql import DataFrame

from tillsight.llm.texts import text_function
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

# Digests (MD5, SHA-1, SHA-2), UUIDs and numbers. Names are told from random letters by their tokens.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[\d+/_=-]+")
# The split pattern of the vocabulary's own training.
TOKEN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "spans array<struct<kind:string,start:int,end:int>>"


def find_spans(text: str, tokens_in, max_ratio: float) -> list[dict]:
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if max(map(len, text.split()), default=0) >= 20:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        patterns = list(found)
        for m in RANDOM.finditer(text):
            if KNOWN.fullmatch(m[0]) or any(a < m.end() and m.start() < b for a, _, b in patterns):
                continue
            if len(m[0]) <= max_ratio * tokens_in(m[0]):
                found.append((m.start(), 3, m.end()))
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]


def find_secrets(docs: DataFrame, ranks_path: str, max_ratio: float = 2.0, text_column: str = "text",
                 column: str = "secrets") -> DataFrame:
    """``docs`` with an array ``column`` of spans: kind, start and end (code points, end exclusive).

    Kinds: assign (a named password, token or key with its value), access (a cloud access key),
    hex (24 or more hexadecimal digits) and random (at most ``max_ratio`` characters a token).
    A null or empty text has none. An existing column of that name is replaced.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        coder = tiktoken.Encoding("secrets", pat_str=TOKEN_SPLIT, mergeable_ranks=table, special_tokens={})
        return lambda texts: [find_spans(t, lambda s: len(coder.encode_ordinary(s)), max_ratio) for t in texts]

    return docs.withColumn(column, text_function(start, SPANS)(text_column))
