"""Secrets in text: known patterns, and a linear-chain conditional random field.

The patterns find assigned passwords and tokens, access key ids and long hex
strings. The field reads the tokens of a line, tags each as the beginning, the
inside or the outside of a secret from its shape, the words around it and the kind
of file, and adds what the patterns miss. It is trained here, on lines made from
templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landfall.llm.common import keep_texts, long, map_texts
from landfall.llm.crf import Chain

ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ASSIGN = re.compile(
    rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Z0-9+/_.=-]+)", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

PIECE = re.compile(rb"[A-Za-z0-9+/_.\x80-\xff-]+(?:={1,2}(?![A-Za-z0-9\"' ]))?|[^\sA-Za-z0-9+/_.\x80-\xff-]")
# Unusual tokens: letters and digits mixed, or many letters of both cases.
OPENER = re.compile(rb"(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{8,}")
LETTERS = re.compile(rb"(?=[A-Z]*[a-z])(?=[a-z]*[A-Z][A-Za-z]*[A-Z])[A-Za-z]{16,}")
UNUSUAL = re.compile(rb"(?<![A-Za-z0-9+/_.=-])(?:" + OPENER.pattern + rb"|" + LETTERS.pattern + rb")")
HINTS = re.compile(rb"pass|pwd|secret|token|key|auth|bearer|credential|private", re.IGNORECASE)
# Names of secrets; after the weak ones, other values are as common.
STRONG = re.compile(rb".*(?:passw(?:or)?d|passphrase|pwd|secret|credentials?|bearer|private_?key)", re.IGNORECASE)
WEAK = re.compile(rb"(?:.*[_.-])?(?:(?:api|access)?key|auth|authorization|pass)|.*token", re.IGNORECASE)
# What stands for a value or a type in code.
CONSTANT = re.compile(rb"none|null|nil|true|false|undefined|str|string|bytes|text|int|bool|char|object|any|self|this|optional|required", re.IGNORECASE)
BEGIN, INSIDE, OUTSIDE = range(3)

# Signs around names in code, but hardly around a secret.
CODE_SIGNS = (b"(", b")", b"[", b"]", b"{", b"}", b"$", b"<", b">")

SPAN = T.StructType([T.StructField("kind", T.StringType()), long("start"), long("end")])


def named_values(pieces: list[tuple[int, bytes]]) -> list[str]:
    """For each token how it is named as a secret: by a strong or weak name, with a
    sign between them or without; empty if it is not. A value goes on up to its
    closing quote, or else up to white space."""
    found = [""] * len(pieces)
    for i, (_, piece) in enumerate(pieces):
        name = "strong" if STRONG.fullmatch(piece) else "weak" if WEAK.fullmatch(piece) else ""
        if not name:
            continue
        k, marks = i + 1, b""
        while k < len(pieces) and pieces[k][1] in (b'"', b"'", b":", b"=", b">"):
            marks += pieces[k][1]
            k += 1
        signed = re.search(rb"[:=]", marks)
        quote = marks[-1:] if marks[-1:] in (b'"', b"'") and (signed or len(marks) == 1) else b""
        first = k
        while k < len(pieces) and pieces[k][1] != quote:
            if not quote and (pieces[k][1] in (b",", b";", b")", b'"', b"'") or k > first and pieces[k][0] > pieces[k - 1][0] + len(pieces[k - 1][1])):
                break
            k += 1
        if quote and k == len(pieces):  # never closed
            k = min(first + 1, k)
        for j in range(first, k):
            found[j] = found[j] or f"{name} {'sign' if signed else 'next'} {'first' if j == first else 'more'}"
    return found


def token_features(placed: list[tuple[int, bytes]], texty: bool) -> Iterator[list[str]]:
    """For each token (with its place) its shape, its neighbours, its name and whether
    the file is mostly prose."""
    pieces = [p for _, p in placed]
    values = named_values(placed)
    hints = [bool(HINTS.search(p)) for p in pieces]
    for i, piece in enumerate(pieces):
        digits = sum(48 <= c < 58 for c in piece)
        kinds = (digits > 0, piece != piece.lower(), piece != piece.upper(), b"." in piece, not piece.isalnum())
        shape = "".join("01"[k] for k in kinds)
        turns = len(re.findall(rb"[A-Za-z][0-9]|[0-9][A-Za-z]", piece))  # letters and digits mixed
        opens = bool(OPENER.fullmatch(piece))
        before, after = (pieces[i - 1] if i else b""), (pieces[i + 1] if i + 1 < len(pieces) else b"")
        yield [
            f"shape {shape}",
            f"size {min(len(piece), 40).bit_length()}",
            f"turns {min(turns, 4)}",
            f"opens {opens} {min(turns, 4)} {texty}",
            f"before {before.decode('latin-1') if len(before) == 1 else 'word'} {opens}",
            f"after {after.decode('latin-1') if len(after) == 1 else 'word'} {opens}",
            f"hint {any(hints[max(0, i - 5) : i])} {opens}",
            "hex" if re.fullmatch(rb"[0-9a-fA-F]{16,}", piece) else "mixed",
            f"value {values[i]}",
            f"value {values[i]} {min(len(piece), 40).bit_length()}",
            f"value {values[i]} {shape[:3]} {bool(LETTERS.fullmatch(piece))}",
            f"code {bool(CONSTANT.fullmatch(piece))}",
            f"value {values[i]} before {after.decode('latin-1') if after in CODE_SIGNS else '-'}",
            f"value {values[i]} after {before.decode('latin-1') if before in CODE_SIGNS else '-'}",
            f"names {bool(values[i])} {b'.' in piece.strip(b'.') and not digits} {b'_' in piece and not digits}",
        ]


def made_lines(n: int = 2000, seed: int = 7) -> list[tuple[bytes, bytes]]:
    """Invented training lines, each with the secret that it holds (or nothing)."""
    rng = np.random.default_rng(seed)
    some = lambda letters, a, b: "".join(rng.choice(list(letters), rng.integers(a, b)))
    lower, digits, upper = "abcdefghijklmnopqrstuvwxyz", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    prose = lambda a, b: " ".join(some(lower, 1, 11) for _ in range(rng.integers(a, b)))
    secrets = (
        lambda: some(lower + upper + digits, 20, 44) + "7x",
        lambda: some("0123456789abcdef", 32, 41),
        lambda: "ghx_" + some(lower + upper + digits, 24, 37) + "4q",
        lambda: some(lower + upper + digits + "+/", 30, 60) + "9Z",
    )
    word = lambda: some(lower, 3, 9)
    # all letters, all digits, short ones, and several words in quotes
    plain = (
        lambda: "".join(word().capitalize() for _ in range(rng.integers(2, 6))),
        lambda: some(digits, 5, 17),
        lambda: some(lower + upper + digits, 5, 12),
        lambda: some(lower, 5, 16),
        lambda: f"{some(lower + upper, 3, 7)}{some('!$@#%', 1, 2)}{some(lower + digits, 2, 6)}",
        lambda: " ".join(word() for _ in range(rng.integers(3, 6))),
    )
    letters = lambda: some(lower + upper, 20, 44)
    strong = ("pwd", "db_pwd", "bearer", "credential", "client_secret", "passphrase", "password", "private_key")
    names = ("auth", "bearer", "private_key", "credential", "client_secret", "access_key", "pwd", "token", "key")
    harmless = (
        lambda: f"{some(lower, 3, 9)}.{some(digits, 1, 3)}@mail{some(digits, 1, 2)}.example.com",
        lambda: f"https://www.{some(lower, 4, 9)}.example.com/{some(lower, 2, 8)}{some(digits, 1, 4)}.html",
        lambda: f"{some(lower, 4, 9)}-{some(digits, 1, 3)}.{some(digits, 1, 2)}.tar.gz",
        lambda: f"2024-0{some('123456789', 1, 2)}-1{some(digits, 1, 2)}T10:00",
        lambda: some(digits, 8, 17),
        lambda: f"{some(upper, 2, 4)}-{some(digits, 3, 6)}",
        lambda: f"{some(lower, 5, 9)}{some(digits, 1, 3)}",
        lambda: some(lower, 3, 12),
    )
    named = lambda: (*strong, *names)[rng.integers(len(strong) + len(names))]
    constants = ("None", "null", "True", "false", "string", "str", "undefined", "nil", "self", "bool")
    values = (  # what code puts where a secret could stand
        lambda: constants[rng.integers(len(constants))],
        lambda: f"{word()}.{word()}({word() if rng.random() < 0.5 else ''})",
        lambda: f"{word()}({word()}, {some(digits, 1, 5)})",
        lambda: f"{word()}_{word()}({word()})",
        lambda: f"{word()}.{word()}.{word()}",
        lambda: f"self.{word()}_{word()}",
        lambda: f"{word()}.{some(lower, 3, 8)}[{word()}]",
        lambda: f"rsa.{word()}({some(digits, 4, 5)}",
        lambda: "${" + some(upper, 4, 12) + "}",
        lambda: f"<{word()}>",
    )
    code = (
        lambda: f"{named()}{(' = ', '=', ': ')[rng.integers(3)]}{values[rng.integers(len(values))]()}",
        lambda: f"{named()}{(' = ', '=', ': ')[rng.integers(3)]}{values[rng.integers(len(values))]()}",
        lambda: f"{word()}_{named()}s({word()}{(')', ', ' + word() + ')')[rng.integers(2)]}",
        lambda: f"if ({named()} {('==', '!=', 'is')[rng.integers(3)]} {constants[rng.integers(len(constants))]})",
        lambda: f"def {word()}({named()}: {constants[rng.integers(len(constants))]}, {word()}):",
        lambda: f"{word()}({named()}={word()}.{word()})",
    )
    lines = []
    for i in range(n):
        kind = rng.integers(4)
        if not i % 2 and kind == 3:
            secret, line = "", code[rng.integers(len(code))]()
        elif i % 2 and kind in (0, 3):
            secret = plain[rng.integers(len(plain))]()
            quote = '"' if " " in secret else ('"', "'", "")[rng.integers(3)]
            sign = (" = ", ": ", "=", '": ')[rng.integers(4 if quote else 3)]
            line = f"{prose(0, 7)} {strong[rng.integers(len(strong))]}{sign}{quote}{secret}{quote} {prose(0, 7)}"
        elif i % 2 and kind == 1 and rng.random() < 0.5:
            secret = letters()
            line = f"{prose(0, 7)} {names[rng.integers(len(names))]}{(' ', ': ', '=')[rng.integers(3)]}{secret} {prose(0, 7)}"
        elif i % 2:
            secret = secrets[rng.integers(len(secrets))]()
            name = names[rng.integers(len(names))]
            sign = (" = ", ": ", "=", " ")[rng.integers(4)]
            quote = ('"', "'", "")[rng.integers(3)]
            line = f"{prose(0, 7)} {name}{sign}{quote}{secret}{quote} {prose(0, 7)}"
        elif kind == 0:  # names of secrets in prose, and before other values
            secret = ""
            name = (*strong, *names)[rng.integers(len(strong) + len(names))]
            weak = ("key", "auth", "pass", "token")[rng.integers(4)]
            value = (f"{name} {word()}", f"{name}={some(lower + digits, 1, 4)}", f"{weak}: {some(lower, 2, 10)}", f"{name}. {word()}")
            line = f"{prose(0, 7)} {value[rng.integers(4)]} {prose(0, 7)}"
        else:
            secret = ""
            name = names[rng.integers(len(names))] if rng.random() < 0.2 else some(lower, 2, 9)
            line = f"{prose(0, 7)} {name} {harmless[rng.integers(len(harmless))]()} {prose(0, 7)}"
        lines.append((line.encode(), secret.encode()))
    return lines


def trained(lines: list[tuple[bytes, bytes]]) -> Chain:
    """The field fitted to lines and their secrets."""
    features, tags = [], []
    for i, (line, secret) in enumerate(lines):
        start = line.find(secret) if secret else len(line)
        end = start + len(secret)
        pieces = [(m.start(), m.group()) for m in PIECE.finditer(line)]
        features.append(list(token_features(pieces, i % 4 < 2)))
        inside = [a < end and a + len(p) > start for a, p in pieces]
        tags.append([OUTSIDE if not x else INSIDE if k and inside[k - 1] else BEGIN for k, x in enumerate(inside)])
    return Chain.fit(features, tags, 3)


@lru_cache(maxsize=1)
def default_chain() -> Chain:
    return trained(made_lines())


def tagged(text: bytes, chain: Chain) -> list[tuple[int, int]]:
    """Spans that the field tags as secrets, in bytes.

    Lines with neither a word that hints at secrets nor an unusual token are not decoded.
    """
    spans, at = [], 0
    texty = text.count(b"=") * 50 < len(text.split())
    for line in text.split(b"\n"):
        if HINTS.search(line) or UNUSUAL.search(line):
            pieces = [(m.start(), m.group()) for m in PIECE.finditer(line)]
            tags = chain.decode(token_features(pieces, texty))
            for i in np.flatnonzero(tags == BEGIN):
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                if last > i or not CONSTANT.fullmatch(pieces[i][1]):
                    spans.append((at + pieces[i][0], at + pieces[last][0] + len(pieces[last][1])))
        at += len(line) + 1
    return spans


def find(text: bytes, chain: Chain) -> list[tuple[int, int, int]]:
    """All secrets as (start, kind number, end) in code points, in order."""
    spans = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 6]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m.group()) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(a, 3, b) for a, b in tagged(text, chain) if not any(x < b and a < y for x, _, y in spans)]
    if not text.isascii():
        places, at, chars = {}, 0, 0
        for place in sorted({p for a, _, b in spans for p in (a, b)}):
            chars += len(text[at:place].decode("utf-8", "replace"))
            places[place], at = chars, place
        spans = [(places[a], k, places[b]) for a, k, b in spans]
    return sorted(spans)


def find_secrets(docs: DataFrame, chain: Chain | None = None) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of kind, start and end.

    Kinds are assign, access, hex and tagged; spans count code points, end
    exclusive, by start and then kind. Null texts have none.
    """
    model = chain or default_chain()
    row = lambda text: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(text, model)]
    return map_texts(
        docs, lambda texts: [[row(t) for t in texts]], [T.StructField("secrets", T.ArrayType(SPAN))], ["doc_id"]
    )


def keep_without_secrets(docs: DataFrame, chain: Chain | None = None) -> DataFrame:
    """The rows of ``docs`` in which nothing is found, with all their columns."""
    model = chain or default_chain()
    return keep_texts(docs, lambda texts: [not find(t, model) for t in texts], ["text"])
