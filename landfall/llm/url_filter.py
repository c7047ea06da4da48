"""URL filter with pattern rules that are looked up by their rarest piece.

A rule can only match a URL that has all of the rule's words. Each rule is filed
under the word, or the four letters of a word, that the fewest URLs have, so the
pieces of a URL bring up a handful of rules, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import ASCII_LOWER, map_texts, string

WORD = re.compile(rb"[a-z0-9]+")
PIECE = 4  # letters of a word that a rule can be filed under
STARTS = {"host": rb"[^/]*?", "path": rb"[^/]*/.*?", "any": rb".*?"}


@dataclass(frozen=True)
class Rule:
    """A rule's text, its verdict (allow or block) and the place where it must stand.

    A ``site`` rule such as ``example.com/en/`` fits the host and all its subdomains if
    the path starts with the rule's. The others are patterns for the ``host``, the
    ``path`` or ``any`` of both, in upper or lower case. Their text must stand between
    separators; a ``*`` at an end lifts that there, and a ``-`` stands for one separator
    or none, so ``free-bets`` also fits ``freebets`` and ``free_bets``.
    """

    text: str
    verdict: str
    place: str = "site"

    @property
    def regex(self) -> re.Pattern[bytes]:
        if self.place == "site":
            return re.compile(rb"(?:[^/]*\.)?" + re.escape(self.text.encode()))
        text = rb"[^a-z0-9/]?".join(re.escape(x.encode()) for x in self.text.strip("*").split("-"))
        before = b"" if self.text.startswith("*") else rb"(?<![a-z0-9])"
        after = b"" if self.text.endswith("*") else rb"(?![a-z0-9])"
        return re.compile(STARTS[self.place] + before + text + after, re.DOTALL | re.IGNORECASE)

    @property
    def pieces(self) -> set[bytes]:
        """What each URL that the rule fits has among its own pieces."""
        words = WORD.findall(self.text.lower().encode())
        if self.place == "site":  # a last word without a separator can go on in the URL
            return set(words[:-1] if self.text[-1:].isalnum() else words)
        whole = len(words) == 1 and "*" not in self.text
        return {x for w in words for x in word_pieces(w)} or (set(words) if whole else set())


def word_pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE] for i in range(len(word) - PIECE + 1)]


def url_pieces(place: bytes) -> set[bytes]:
    """The words of a host and path, and all runs of four letters in them."""
    words = set(WORD.findall(place.translate(ASCII_LOWER)))
    return words.union(*map(word_pieces, words))


def patterns(place: str, firsts: str, seconds: str = "") -> tuple[Rule, ...]:
    """Rules that block each of the first words, followed by each of the second."""
    pairs = product(firsts.split(), seconds.split() or [""])
    return tuple(Rule("-".join(filter(None, pair)), "block", place) for pair in pairs)


GAMBLING = (
    *patterns("host", "*casino* *jackpot* *roulette* *blackjack* *baccarat* *sportsbook* *bookmaker* *gambling* betting bets poker slots"),
    *patterns("any", "free online live sports crypto", "bet bets betting casino casinos gambling poker slots spins"),
    *patterns("path", "casino no-deposit", "bonus bonuses"),
)
PILLS = (
    *patterns("host", "*viagra* *levitra* *kamagra* *tadalafil* *sildenafil* cialis pills"),
    *patterns("any", "buy cheap discount generic order online", "cialis pills steroids tramadol viagra xanax"),
    *patterns("host", "buy cheap discount generic order online", "drugs meds"),
    *patterns("any", "diet weight-loss enhancement", "pills"),
)
ADULT = (
    *patterns("host", "*porn *porno *pornos *hentai* *camgirl* *xvideo* milf milfs xxx nsfw sex nudes escorts"),
    *patterns("host", "*porn", "flix* hub* movie* pics* sex* site* star* tube* vid* xxx*"),
    *patterns("any", "adult sex xxx nude", "x xxx cam cams chat clips dating movies photos pics tube video videos webcams"),
    *patterns("path", "porn porno xxx hentai"),
)
LINK_FARMS = (
    *patterns("host", "*backlinks* spam"),
    *patterns("any", "backlink link links seo spam", "exchange farm farms wheel"),
    *patterns("any", "buy cheap free", "backlinks followers traffic"),
)
TRACKERS = (
    *patterns("host", "*adserver* *doubleclick* *clicktrack* ads adserv adservice popads"),
    *patterns("any", "ad ads banner click pixel", "click exchange network serve server serving syndication track tracker tracking"),
)
# Unwanted sites and pages by kind; ``read_rules`` takes further ones from a table.
UNWANTED = tuple(dict.fromkeys((*GAMBLING, *PILLS, *ADULT, *LINK_FARMS, *TRACKERS)))


def read_rules(table: DataFrame) -> tuple[Rule, ...]:
    """Rules from a table with the columns text, verdict and place."""
    rules = tuple(Rule(r["text"], r["verdict"], r["place"]) for r in table.select("text", "verdict", "place").collect())
    for rule in rules:
        if not rule.text or rule.verdict not in ("allow", "block") or rule.place not in ("site", *STARTS):
            raise ValueError(f"not a rule: {rule}")
    return rules


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, mark, rest = url.partition(b"://")
    if not mark:
        return b"", b""
    place = re.split(rb"[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition(b"/")
    return host.translate(ASCII_LOWER), slash + path


def piece_counts(pages: DataFrame, rules: tuple[Rule, ...]) -> dict[bytes, int]:
    """URLs that have each piece of the rules."""
    wanted = set().union(*(r.pieces for r in rules))
    own = lambda urls: [[[x.decode() for x in wanted & url_pieces(b"".join(split_url(u)))] for u in urls]]
    found = map_texts(pages, own, [T.StructField("pieces", T.ArrayType(T.StringType()))], [], ["url"])
    counts = found.select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    return {row["piece"].encode(): row["count"] for row in counts.collect()}


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and pattern.

    The longest site rule that fits decides and stands in ``rule``. Without one, a
    URL is blocked if a pattern that blocks fits (it stands in ``pattern``) and none
    that allows does, and allowed otherwise. Null urls have no host and are allowed.
    """
    counts = piece_counts(pages, rules)
    filed: dict[bytes, list[tuple[Rule, re.Pattern[bytes]]]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        rarest = min(rule.pieces, key=lambda x: (counts.get(x, 0), x), default=b"")
        filed[rarest].append((rule, rule.regex))

    def judge(urls: list[bytes]) -> list[list]:
        columns: list[list] = [[], [], [], [], []]
        for url in urls:
            host, path = split_url(url)
            place = host + path
            near = filed.keys() & (url_pieces(place) | {b""})
            fits = [r for x in near for r, regex in filed[x] if regex.match(place)]
            sites = [r for r in fits if r.place == "site"]
            others = [r for r in fits if r.place != "site"]
            if any(r.verdict == "allow" for r in others):
                others = []
            best = max(sites, key=lambda r: len(r.text), default=None)
            pattern = None if best else min((r.text for r in others), default=None)
            verdict = best.verdict if best else "block" if pattern else "allow"
            row = (host.decode("utf-8", "replace"), path.decode("utf-8", "replace"), best and best.text, verdict, pattern)
            for column, value in zip(columns, row):
                column.append(value)
        return columns

    return map_texts(pages, judge, list(map(string, ("host", "path", "rule", "verdict", "pattern"))), ["page_id"], ["url"])
