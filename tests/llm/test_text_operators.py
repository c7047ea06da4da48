"""Text operators against brute force, on small rows built here. Texts with secrets,
licences or insults are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.llm import decontaminate, licences, packing, quality, repeats, secrets, simhash, toxicity, url_filter
from landfall.llm.tokens import Tokens, read_vocabulary

WORDS = "the and of river stone green house walks slowly under bright morning light over quiet hills while birds sing".split()
SITE = (url_filter.Rule("com/", "allow"), url_filter.Rule("example.com/en/", "block"))
PHRASES = (licences.Template("mit", "under the mit license"), licences.Template("cc-by-nc", "cc by nc"))


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n))


def odd_rows():
    """Nulls, empty and blank texts, a very long one, repeated rows and repeated ids."""
    rng = random.Random(1)
    long_text = prose(rng, 30_000)
    texts = [None, "", "  \n\t ", "a", long_text, long_text, prose(rng, 60), prose(rng, 60), "é" * 70, "x" * 9000]
    rows = [(i, t, "en" if i % 2 else None, "s", 1) for i, t in enumerate(texts)]
    return rows + [rows[6], rows[0], (7, prose(rng, 40), "xx", None, None), (None, prose(rng, 40), "en", "s", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    # extra columns named like those that the operators make
    df = spark.createDataFrame(odd_rows(), "doc_id long, text string, lang string, source string, score long")
    return df.withColumn("code", F.lit("x")).withColumn("spans", F.lit(2)).withColumn("k0", F.lit(3)).withColumn("version", F.lit("v"))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("a", "one two three"), ("b", None), (None, "x"), ("c", "")], "item_id string, text string")


def operators(benchmark):
    return {
        "quality": quality.quality_report,
        "simhash": simhash.near_duplicates,
        "repeats": repeats.remove_repeats,
        "secrets": secrets.find_secrets,
        "licences": lambda d: licences.licence_labels(d, PHRASES),
        "benchmark": lambda d: decontaminate.benchmark_matches(d, benchmark),
        "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.train([b"good day", b"you grobblefink"], [0, 1])),
    }


@pytest.mark.parametrize("name", ["quality", "simhash", "repeats", "secrets", "licences", "benchmark", "toxicity"])
def test_one_row_per_document_for_odd_and_empty_tables(docs, benchmark, name):
    operator = operators(benchmark)[name]
    found = [r["doc_id"] for r in operator(docs).collect()]
    assert sorted(found, key=str) == sorted((r[0] for r in odd_rows()), key=str)
    assert operator(docs.limit(0)).collect() == []


def test_filters_keep_all_columns(docs, benchmark):
    for kept in (
        quality.keep_good(docs),
        simhash.keep_one_of_each(docs),
        secrets.keep_without_secrets(docs),
        decontaminate.keep_clean(docs, benchmark),
    ):
        assert kept.schema.names == docs.schema.names
        assert kept.count() > 0
    assert simhash.keep_one_of_each(docs).filter("doc_id = 5 OR doc_id = 2").count() == 0


def test_fingerprints_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)  # so that shards are split into several trees
    rng = random.Random(2)
    base = [prose(rng, 80).split() for _ in range(12)]
    rows = []
    for i in range(240):
        words = list(base[i % len(base)])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))

    def bits(text):
        words = text.split()
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in found] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(11)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, c.upper()), (None, a)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r["doc_id"], (r["text"] or "").lower()) for r in kept), key=str)
    assert found == sorted([(1, a), (2, b), (3, c), (None, a)], key=str)


def test_removed_repeats_match_all_windows(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abc \n") for _ in range(rng.randint(30, 200))) for _ in range(20)]
    passages += ["a" * 300, "ab" * 120, "é" * 80]
    rows = [(i, "".join(rng.choice(passages)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5)))) for i in range(120)]
    first = {}
    for i, text in rows:
        data = text.encode()
        for j in range(len(data) - 49):
            first.setdefault(data[j : j + 50], i)
    want = []
    for i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first[data[j : j + 50]] < i:
                gone[j : j + 50] = b"\1" * 50
        want.append(bytes(b for b, g in zip(data, gone) if not g))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [bytes(r["kept"]) for r in found] == want


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xxhello dear worldyy", b"ahello dear worldb", b"hello dear friend"]
    text, place, found = repeats.maximal_repeats(texts, 9)
    made = {texts[text[a]][place[a] : place[a] + n]: sorted(zip(text[a:b].tolist(), place[a:b].tolist())) for n, a, b in found}
    assert made == {b"hello dear world": [(0, 2), (1, 1)], b"hello dear ": [(0, 2), (1, 1), (2, 0)]}


def test_benchmark_words_match_all_windows():
    rng = random.Random(4)
    items = [(str(i), " ".join(rng.choices(WORDS, k=rng.randint(1, 25))).encode()) for i in range(30)]
    texts = []
    for _ in range(60):
        own = [rng.choice(WORDS) for _ in range(40)]
        own[10:10] = rng.choice(items)[1].decode().upper().split()
        texts.append(", ".join(own).encode())
    n_words, n_hit, found, matches = decontaminate.find(texts, decontaminate.windows_of(items, 13))
    for k, text in enumerate(texts):
        words = text.decode().lower().replace(",", "").split()
        hit, names = set(), set()
        for name, item in items:
            own = item.decode().split()
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit.update(p for i in at for p in range(i, i + size))
            names |= {name} if at else set()
        assert (n_words[k], n_hit[k], found[k]) == (len(words), len(hit), sorted(names))
        assert {p for m in matches[k] for p in range(m["first_word"], m["first_word"] + m["n_words"])} == hit


def test_benchmark_in_parts_gives_the_same_matches(spark, monkeypatch):
    rng = random.Random(8)
    items = [(None if i % 9 == 0 else f"i{i % 40}", " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))) for i in range(60)]
    texts = [" ".join(rng.choices(WORDS, k=90) + rng.choice(items)[1].split() * (i % 2)) for i in range(40)]
    docs = spark.createDataFrame([*enumerate([*texts, None, ""]), (0, texts[0]), (1, texts[5])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found():
        rows = decontaminate.benchmark_matches(docs, benchmark).collect()
        clean = decontaminate.keep_clean(docs, benchmark).collect()
        return sorted((r[0], r[1], r[2], r[3], sorted(map(str, r[4]))) for r in rows), sorted(clean, key=str)

    whole = found()
    monkeypatch.setattr(decontaminate, "PART_BYTES", 2_000)
    assert found() == whole
    assert any(None in row[3] for row in whole[0]) and 0 < len(whole[1]) < docs.count()


def test_secrets_by_pattern_and_by_field():
    chain = secrets.default_chain()
    text = 'é API_KEY: "abc-123" token=ab AKIA' + "A1" * 9 + " " + "0f" * 12 + " plain words 2024-05-01"
    kinds = [(k, text[a:b]) for a, k, b in secrets.find(text.encode(), chain)]
    assert kinds == [(0, 'API_KEY: "abc-123'), (1, "AKIA" + "A1" * 9), (2, "0f" * 12)]
    lines = secrets.made_lines(300, seed=99)  # not those of the training
    right = [[line[a:b] for a, b in secrets.tagged(line, chain)] == ([s] if s else []) for line, s in lines]
    assert np.mean(right) > 0.95


def test_secrets_of_letters_digits_or_few_characters():
    chain = secrets.default_chain()
    made_up = {  # invented for this test
        "pwd: CorrectHorseBattery": "CorrectHorseBattery",
        "Authorization: Bearer QwErTyUiOpAsDfGhJkLzXcVb": "QwErTyUiOpAsDfGhJkLzXcVb",
        "db_pwd = 48213377": "48213377",
        "pwd=hunt7": "hunt7",
        'credential: "correct horse battery staple"': "correct horse battery staple",
    }
    found = {line: [line[a:b] for a, _, b in secrets.find(line.encode(), chain)] for line in made_up}
    assert found == {line: [secret] for line, secret in made_up.items()}
    harmless = ["the key point is that a bearer of news must pass", "key: value", "a password must be changed often"]
    assert [secrets.find(line.encode(), chain) for line in harmless] == [[], [], []]


def test_toxicity_finds_unseen_misspellings():
    rng = random.Random(5)
    texts = [prose(rng, 50) for _ in range(300)]
    insults = ["grobblefink", "snarkwit"]  # made up, as words that only toxic texts have
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [f"{t} {rng.choice(insults)} end" if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.train([t.encode() for t in texts], [int(x) for x in toxic])
    assert (model.words([b"grobblefinks", b"snarkwitt", b"grobblfink"]) > 0).all()
    assert (model.words([w.encode() for w in WORDS]) < 0).all()


def test_quality_counts():
    text = "one two three four five six # \n \none two three four five six #\nlast é"
    row = quality.measure([text.encode(), b""], ["en", None], read_vocabulary(), quality.BANDS)
    assert [int(c[0]) for c in row[:5]] == [16, len(re.sub(r"\s", "", text)), 2, 0, 14]
    assert [int(c[1]) for c in row[:7]] == [0, 0, 0, 0, 0, 1, 0]


def test_tokens_of_words_are_those_of_the_text():
    texts = ["a b\nc", "\n x", " lead", "two  spaces", "tail ", "\n\na", "é ü\t\nz", "", "words, and more words\nhere"]
    model = Tokens(read_vocabulary())
    ids, text = model.encode([t.encode() for t in texts])
    assert [ids[text == i].tolist() for i in range(len(texts))] == [model.model.encode(t) for t in texts]


def test_packing_keeps_every_token(docs):
    sequences = packing.Sequences(lengths=(64, 256, 1024))
    rows = packing.pack_documents(docs, sequences=sequences).toPandas()
    counted = packing.count_tokens(docs).toPandas()
    assert rows["n_tokens"].sum() == counted["n_tokens"].sum()
    bins = rows.groupby("sequence_id").agg({"n_tokens": "sum", "sequence_tokens": "first", "sequence_length": "first"})
    assert (bins["n_tokens"] == bins["sequence_tokens"]).all()
    smallest = bins["n_tokens"].map(lambda n: min(x for x in sequences.lengths if x >= n))
    assert (bins["sequence_length"] == smallest).all()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = [None, "no url", "http://A.Example.com/en/x?y", "https://example.com/fr#z", "http://x.net", "http://cheap-pills.org/a", "http://notexample.com"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, (*SITE, *url_filter.UNWANTED)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.com", "/en/x", "example.com/en/", "block"),
        ("example.com", "/fr", "com/", "allow"),
        ("x.net", "", None, "allow"),
        ("cheap-pills.org", "/a", None, "block"),
        ("notexample.com", "", None, "allow"),
    ]


def test_url_patterns_fit_kinds_of_sites(spark):
    unwanted = ["www.casino-win.org", "bestcasino24.com", "x.org/Online_Poker/1", "buyviagra.net", "free-porn.tv", "bestpornhub.net", "link-farm.io", "adserver.x.com"]
    wanted = ["news.org/casino-fire", "specialist.com", "essex.ac.uk", "betterhomes.com", "visitmilford.com", "www.pornic.fr", "tracker.debian.org", "health.org/order-drugs-online", "adstock.org/tracks", "farm.org/links", "my-bets.org/own"]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(unwanted + wanted)], "page_id long, url string")
    own = url_filter.read_rules(spark.createDataFrame([("own", "allow", "path")], "text string, verdict string, place string"))
    rows = url_filter.judge_urls(pages, (*SITE[1:], *url_filter.UNWANTED, *own)).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["block"] * len(unwanted) + ["allow"] * len(wanted)


ARTICLE = "<article><h1>T</h1><p>one two</p></article>"


def test_licence_places(spark):
    texts = [None, "", "Under the MIT License. under, the mit\nlicense", "cc-by-nc 4", "GNU General Public License, version 3", "mit under the license"]
    rows = licences.licence_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PHRASES)
    found = [(r["n_words"], r["starts"], r["labels"]) for r in rows.orderBy("doc_id").collect()]
    assert found == [(0, [], []), (0, [], []), (8, [0, 4], ["mit"]), (4, [0], ["cc-by-nc"]), (6, [], ["gpl-3"]), (4, [], [])]


def test_places_of_phrases_match_a_search(spark):
    rng = random.Random(10)
    pool = "under the mit license cc by nc , -".split()
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 400))).upper() for _ in range(60)]
    rows = licences.licence_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PHRASES)
    want = []
    for text in texts:
        words = re.findall("[a-z0-9]+", text.lower())
        at = lambda phrase: [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        want.append((len(words), sorted(i for p in PHRASES for i in at(p.words))))
    assert [(r["n_words"], r["starts"]) for r in rows.orderBy("doc_id").collect()] == want


NOTICES = {
    """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""": ["gpl-3"],
    """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
 License as published by the Free Software Foundation""": ["lgpl"],
    """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.""": ["mpl-2"],
    """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:""": ["bsd"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
}


def test_usual_notices_get_labels_also_with_a_changed_word(spark):
    changed = {n.replace("terms", "rules").replace("conditions", "terms"): x for n, x in NOTICES.items()}
    plain = {"The general public may use the free software version of either license.": [], "We redistribute forms in source order.": []}
    cases = [*NOTICES.items(), *changed.items(), *plain.items()]
    rows = [(i, f"x {text} y") for i, (text, _) in enumerate(cases)]
    found = licences.licence_labels(spark.createDataFrame(rows, "doc_id long, text string"), PHRASES).orderBy("doc_id").collect()
    assert [(text, r["labels"]) for (text, _), r in zip(cases, found)] == cases
    assert all((r["score"] > 0.8) == bool(r["labels"]) and r["score"] <= 1 for r in found)


def test_digest_of_no_spans_is_that_of_the_empty_string(spark):
    from landfall.llm.common import joined_sha256

    empty = spark.range(1).select(joined_sha256(F.array().cast("array<string>"))).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()


# Lines of code and secrets made up for the test.
CODE_LINES = (
    "pwd = os.getcwd()", "creds = load_credentials(path)", "key = rsa.generate(2048)", "credential = None", "pwd: string", "if (pwd == null)",
    "def login(user, password):",
)
SECRET_LINES = {
    "pwd: CorrectHorseBattery": "CorrectHorseBattery",
    "db_pwd = hunter2x": "hunter2x",
    "bearer dGhpc0lzQVRva2VuWm9v1x": "dGhpc0lzQVRva2VuWm9v1x",
    "passphrase: 'correct horse battery staple'": "correct horse battery staple",
}


def test_code_is_no_secret():
    found = lambda line: [line.encode()[a:b].decode() for a, b in secrets.tagged(line.encode(), secrets.default_chain())]
    assert {line: found(line) for line in CODE_LINES} == {line: [] for line in CODE_LINES}
    assert {line: found(line) for line in SECRET_LINES} == {line: [secret] for line, secret in SECRET_LINES.items()}


# Plain sentences written for the test: a fisher goes out to sea.
PROSE = {
    "Greek": "Το πρωί ο ψαράς κατέβηκε στο λιμάνι και ετοίμασε τη βάρκα του. Η θάλασσα ήταν ήρεμη και ο ουρανός καθαρός.",
    "Hebrew": "בבוקר ירד הדייג אל הנמל והכין את הסירה שלו. הים היה שקט והשמיים היו בהירים, אבל רוח קרירה נשבה מן ההרים.",
    "Arabic": "في الصباح نزل الصياد إلى الميناء وجهز قاربه. كان البحر هادئا والسماء صافية، لكن ريحا باردة كانت تهب من الجبال.",
    "Cyrillic": "Утром рыбак спустился в гавань и приготовил свою лодку. Море было спокойным, а небо ясным, но с гор дул ветер.",
    "Hangul": "아침에 어부는 항구로 내려가서 배를 준비했다. 바다는 잔잔했고 하늘은 맑았지만 산에서 시원한 바람이 불어왔다.",
    "Hindi": "सुबह मछुआरा बंदरगाह पर गया और उसने अपनी नाव तैयार की। समुद्र शांत था और आसमान साफ था।",
    "Tamil": "காலையில் மீனவர் துறைமுகத்திற்குச் சென்று தனது படகைத் தயார் செய்தார். கடல் அமைதியாக இருந்தது, வானம் தெளிவாக இருந்தது.",
    "Georgian": "დილით მეთევზე ნავსადგურში ჩავიდა და თავისი ნავი მოამზადა. ზღვა მშვიდი იყო და ცა მოწმენდილი.",
    "Bengali": "সকালে জেলে বন্দরে গিয়ে তার নৌকা প্রস্তুত করল। সমুদ্র শান্ত ছিল এবং আকাশ পরিষ্কার ছিল।",
    "Armenian": "Առավոտյան ձկնորսը իջավ նավահանգիստ և պատրաստեց իր նավակը։ Ծովը հանգիստ էր, իսկ երկինքը՝ պարզ։",
}


def test_prose_in_other_scripts_is_kept(spark):
    rng = random.Random(4)
    mixed = {name: " ".join("".join(rng.sample(w, len(w))) for w in text.split()) for name, text in PROSE.items()}
    rows = [(i, text, "xx") for i, text in enumerate([*PROSE.values(), *mixed.values()])]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_report(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(kept[i] for i in range(len(PROSE)))
    for i, name in enumerate(PROSE):  # letters in random order, where the vocabulary knows the script's words
        assert name not in ("Greek", "Hebrew", "Arabic", "Cyrillic") or not kept[len(PROSE) + i], name
