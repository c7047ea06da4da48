"""Licence notices found through their rarest words, in plain SQL functions.

A template is the wording of a notice with a key phrase in it. Its words that the fewest
documents have are looked up in a document; each place says where the notice would have
to start. Where enough of them agree, the key phrase is verified at its place, so a notice
with a few other words is still found. The score is the share of the notice that stands there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARE = 6  # words of a notice that are looked up


@dataclass(frozen=True)
class Template:
    """A licence's label, a phrase that must stand as it is, and the notice it stands in
    (the phrase alone, if there is none). All in lower case, without punctuation."""

    label: str
    phrase: str
    notice: str = ""

    @property
    def words(self) -> list[str]:
        return (self.notice or self.phrase).split()

    @property
    def phrase_at(self) -> int:
        """The phrase's first word in the notice."""
        before, _, _ = f" {' '.join(self.words)} ".partition(f" {self.phrase} ")
        return len(before.split())

    def rare(self, counts: dict[str, int]) -> list[int]:
        """Places of the words that the fewest documents have."""
        return sorted(range(len(self.words)), key=lambda i: (counts.get(self.words[i], 0), i))[:RARE]


GPL_NOTICE = (
    "you can redistribute it and or modify it under the terms of the gnu {} public license "
    "as published by the free software foundation either version {} of the license or at your option any later version"
)
PHRASES = (
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by-sa", "cc by sa"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
)
NOTICES = (
    Template("gpl-3", "either version 3 of the license", GPL_NOTICE.format("general", "3")),
    Template("gpl-2", "either version 2 of the license", GPL_NOTICE.format("general", "2")),
    Template("agpl-3", "gnu affero general public license", GPL_NOTICE.format("affero general", "3")),
    Template(
        "mpl-2",
        "mozilla public license v 2 0",
        "this source code form is subject to the terms of the mozilla public license v 2 0 "
        "if a copy of the mpl was not distributed with this file you can obtain one at",
    ),
    Template(
        "apache-2",
        "apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    Template(
        "bsd",
        "source and binary forms",
        "redistribution and use in source and binary forms with or without modification "
        "are permitted provided that the following conditions are met",
    ),
    Template(
        "mit",
        "free of charge to any person",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ),
)
# Labels by the names that stand in SPDX-License-Identifier lines.
SPDX = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "gpl 3 0": "gpl-3",
    "gpl 2 0": "gpl-2",
    "lgpl 3 0": "lgpl",
    "lgpl 2 1": "lgpl",
    "agpl 3 0": "agpl-3",
    "mpl 2 0": "mpl-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa 4 0": "cc-by-sa",
    "unlicense": "unlicense",
}
TEMPLATES = (*PHRASES, *NOTICES, *(Template(label, f"spdx license identifier {name}") for name, label in SPDX.items()))

# Every ASCII character but digits and lower-case letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """The text's words in lower case, each between single spaces. (``lower`` also
    changes other letters, but makes none of them a letter of the templates.)"""
    return F.regexp_replace(F.lower(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))), SEPARATORS, " ")


def document_counts(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """Documents that have each word of the templates."""
    known = sorted({w for t in templates for w in t.words})
    own = F.array_distinct(F.filter(F.split(spaced(docs["text"]), " "), lambda w: w.isin(known)))
    rows = docs.select(F.explode(own).alias("word")).groupBy("word").count().collect()  # a row per word of the templates
    return {r["word"]: r["count"] for r in rows}


def starts(places: Column, words: Column, template: Template, rare: list[int]) -> Column:
    """Where the template stands, as an array of word positions from 0.

    ``places`` has the document's words that are rare in some template, with their
    positions. Two thirds of a notice's rare words must agree on where it starts, and
    all of a bare phrase's.
    """
    text = template.words
    own = [F.array_compact(F.transform(places, lambda x: F.when((x["word"] == text[k]) & (x["at"] >= k), x["at"] - k))) for k in rare]
    votes = F.array_sort(F.concat(*own))
    need = len(rare) * 2 // 3 if template.notice else len(rare)
    # the votes for a start stand side by side; a word gives each start one vote at most
    agreed = F.filter(votes, lambda start, i: F.get(votes, i + (need - 1)) == start) if need > 1 else votes
    phrase = template.phrase.split()
    stands = lambda start: F.array_join(F.slice(words, start + (template.phrase_at + 1), len(phrase)), " ") == template.phrase
    return F.filter(F.array_distinct(agreed), stands)


def share(words: Column, found: Column, template: Template) -> Column:
    """The greatest share of the template's words that stand in their place."""
    text = F.array(*map(F.lit, template.words))
    same = lambda start: F.size(F.filter(F.zip_with(F.slice(words, start + 1, len(template.words)), text, lambda a, b: a == b), lambda x: x))
    return F.array_max(F.transform(found, same)) / len(template.words)


def licence_labels(docs: DataFrame, phrases: tuple[Template, ...], templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document: doc_id, n_words, starts, phrase_labels, labels and score.

    ``starts`` are the word positions where one of ``phrases`` stands, in order, and
    phrase_labels their labels; labels has those of ``templates`` too. The score is the
    best share of a template that stands in the text, 0 without a label. Null texts have
    no words; repeated rows get a row each.
    """
    every = (*phrases, *templates)
    counts = document_counts(docs, every)
    rare = [t.rare(counts) for t in every]
    text = docs.select("doc_id", spaced(docs["text"]).alias("spaced"))
    # no template can stand where the rarest word of its phrase is missing
    needed = {min(t.phrase.split(), key=lambda w: (counts.get(w, 0), w)) for t in every}
    likely = reduce(lambda a, b: a | b, [F.contains("spaced", F.lit(f" {w} ")) for w in sorted(needed)])
    split = text.select(
        "doc_id",
        (F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "))) - 1).cast("long").alias("n_words"),
        F.when(likely, F.split(F.trim("spaced"), " ")).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    looked_up = sorted({t.words[i] for t, places in zip(every, rare) for i in places})
    place = lambda w, i: F.when(w.isin(looked_up), F.struct(w.alias("word"), i.alias("at")))
    placed = split.withColumn("places", F.array_compact(F.transform("words", place)))
    found = placed.select(
        "doc_id", "n_words", "words", *[starts(F.col("places"), F.col("words"), t, r).alias(f"t{i}") for i, (t, r) in enumerate(zip(every, rare))]
    )
    here = [F.size(f"t{i}") > 0 for i in range(len(every))]
    labels = lambda n: F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(here[i], every[i].label) for i in range(n)]))))
    score = F.greatest(F.lit(0.0), *[F.when(here[i], share(F.col("words"), F.col(f"t{i}"), t)) for i, t in enumerate(every)])
    return found.select(
        "doc_id",
        "n_words",
        F.array_sort(F.concat(*[F.col(f"t{i}") for i in range(len(phrases))])).alias("starts"),
        labels(len(phrases)).alias("phrase_labels"),
        labels(len(every)).alias("labels"),
        score.alias("score"),
    )
