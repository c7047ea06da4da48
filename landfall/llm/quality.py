"""Quality rules from tokeniser fertility.

Text that a public vocabulary knows breaks into few, long and varied tokens.
Markup debris, shouted or scrambled text and unknown scripts break into short
pieces or raw bytes, and repetitive text uses few different tokens. Each language
has its own bands for characters per token, the share of byte-fallback tokens and
the entropy of the token distribution; a text outside a band is rejected.

Texts in other scripts than Latin are measured with a vocabulary for many languages and
have a band per script, whatever language they are said to be in.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from landfall.llm.byte_bpe import PATTERN, read_ranks, tokens_of
from landfall.llm.common import boolean, double, keep_texts, long, map_texts
from landfall.llm.tokens import read_vocabulary, tokens_for

WINDOW = 5  # words in a window that counts as repeated
MIN_WORDS = 10
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Accepted values; entropy counts as a share of what the text's length allows."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_share: float


# By language; "" holds for every other language and for null.
BANDS = {
    "en": Band(2.3, 9.0, 0.1, 0.65),
    "de": Band(2.3, 9.0, 0.1, 0.635),
    "fr": Band(2.0, 9.0, 0.1, 0.63),
    "es": Band(2.0, 9.0, 0.1, 0.64),
    "": Band(1.0, 12.0, 0.3, 0.5),
}

# By script, measured on ordinary prose and on the same letters in random order. Of other
# scripts the vocabulary knows too few words to tell the two apart.
SCRIPTS = {
    "Greek": Band(1.55, 12.0, 1.0, 0.3),
    "Hebrew": Band(1.6, 12.0, 1.0, 0.3),
    "Arabic": Band(1.6, 12.0, 1.0, 0.3),
    "Cyrillic": Band(1.8, 12.0, 1.0, 0.3),
    "Hangul": Band(1.1, 12.0, 1.0, 0.3),
    "": Band(0.2, 12.0, 1.0, 0.3),
}
LETTERS = {script: regex.compile(rf"\p{{{script}}}+") for script in SCRIPTS if script}
WIDE = 1.4  # bytes a character from which on a text is not mainly in Latin letters


@lru_cache(maxsize=1)
def wide_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("wide", pat_str=PATTERN, mergeable_ranks=tokens_of(ranks), special_tokens={})


def script_of(text: str) -> str:
    """The script of at least half of a text's characters; empty for all but those with a band."""
    share = {name: sum(map(len, letters.findall(text))) for name, letters in LETTERS.items()}
    most = max(share, key=share.get)
    return most if 2 * share[most] >= len(text) else ""


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, the words inside 5-word windows that occur in it twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.
    """
    n = np.fromiter(map(len, words), np.int64, len(words))
    doc = np.repeat(np.arange(len(words)), n)
    total = len(doc)
    if total < WINDOW:
        return np.zeros(len(words), np.int64)
    word = np.fromiter((hash(w) for own in words for w in own), np.int64, total).view(np.uint64)
    key = doc[: total - WINDOW + 1].astype(np.uint64)
    for i in range(WINDOW):
        key = (key ^ word[i : total - WINDOW + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    start = np.flatnonzero(doc[: len(key)] == doc[WINDOW - 1 :])
    order = start[np.argsort(key[start])]
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edge = np.zeros(total + 1, np.int64)
    edge[order[twice]] += 1
    edge[order[twice] + WINDOW] -= 1
    return np.bincount(doc[np.cumsum(edge[:-1]) > 0], minlength=len(words))


def fertility(texts: list[bytes], chars: np.ndarray, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters per token, byte-fallback share and token entropy (bits) of each text."""
    model = tokens_for(vocabulary)
    ids, doc = model.encode(texts)
    n = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    byte_share = np.bincount(doc[model.is_byte[ids]], minlength=len(texts)) / n
    key = np.sort(doc << 32 | ids)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    entropy = np.log2(n) - np.bincount(key[first] >> 32, times * np.log2(times), len(texts)) / n
    return chars / n, byte_share, np.maximum(entropy, 0)


def measure(
    texts: list[bytes], langs: list[str | None], vocabulary: bytes, bands: dict[str, Band], wide: bytes | None = None
) -> list[np.ndarray]:
    """The columns of ``quality_report`` for some texts."""
    words = [t.split() for t in texts]
    of = lambda f, of: np.fromiter(map(f, of), np.int64, len(texts))
    n_words = of(len, words)
    word_chars = of(lambda w: len(b"".join(w).decode("utf-8", "replace")), words)
    n_symbols = of(lambda t: len(t) - len(t.translate(None, SYMBOLS)), texts)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    n_dup_lines = of(lambda x: len(x) - len(set(x)), lines)
    n_repeat = repeated_words(words)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > 20 * n_words)
    chars = of(lambda t: len(t.decode("utf-8", "replace")), texts)
    per_token, byte_share, entropy = fertility(texts, chars, vocabulary)
    n_tokens = np.maximum(of(len, texts), 2) / np.maximum(per_token, 1e-9)
    band = [bands.get(x or "", bands[""]) for x in langs]
    for i in np.flatnonzero(of(len, texts) > WIDE * chars):
        text = texts[i].decode("utf-8", "replace")
        band[i] = SCRIPTS[script_of(text)]
        per_token[i] = len(text) / len(wide_vocabulary(wide or read_wide_ranks()).encode_ordinary(text))
    low, high, most_bytes, least = (np.array([getattr(b, k) for b in band]) for k in Band.__dataclass_fields__)
    fits = (per_token >= low) & (per_token <= high) & (byte_share <= most_bytes)
    fits &= entropy >= least * np.log2(np.clip(n_tokens, 2, 1024))
    kept = ~base_failed & fits
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat, base_failed, kept, per_token, byte_share, entropy]


FIELDS = [
    *map(long, ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    *map(boolean, ("base_failed", "kept")),
    *map(double, ("chars_per_token", "byte_share", "token_entropy")),
]


def read_wide_ranks() -> bytes:
    """The byte-level vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def quality_report(docs: DataFrame, vocabulary: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """One row per document with its counts, its fertility and the verdict ``kept``.

    ``docs`` has doc_id, text and lang. Null texts count as empty, and texts of
    fewer than ten words fail. Repeated rows get a row each.
    """
    model, wide = read_vocabulary(vocabulary), read_wide_ranks()
    return map_texts(docs, lambda t, lang: measure(t, lang, model, bands, wide), FIELDS, ["doc_id"], ["text", "lang"])


def keep_good(docs: DataFrame, vocabulary: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows of ``docs`` that the rules accept, with all their columns."""
    model, wide = read_vocabulary(vocabulary), read_wide_ranks()
    return keep_texts(docs, lambda t, lang: measure(t, lang, model, bands, wide)[6], ["text", "lang"])
