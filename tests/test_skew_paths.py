"""The hot-key code paths, forced on rows built here and checked by brute force."""

import itertools
import random

from pyspark.sql import functions as F

from landfall.operators.graph import co_click_pair_counts
from landfall.operators.sequences import page_jumps, page_triples
from landfall.streaming.aggregates import sessionize


def _landed(spark, rows):
    # Made-up action rows: (session_id, action_time_ms, page_id, click_product_id, user_id).
    return spark.createDataFrame(
        rows, "session_id string, action_time_ms bigint, page_id int, click_product_id int, user_id int"
    )


def _session_rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    # One hot session with most of the rows, ties in time included.
    for i in range(3000):
        rows.append(("hot", 1000 + rnd.randint(0, 800), rnd.randint(1, 6), rnd.randint(1, 40), 1))
    for s in range(200):
        for _ in range(rnd.randint(1, 6)):
            rows.append((f"s{s}", rnd.randint(0, 500), rnd.randint(1, 6), rnd.choice([-1, rnd.randint(1, 40)]), s))
    rows.append((None, 5, 1, 3, 9))
    rows.append(("s1", None, 2, 3, 9))
    return rows


def _brute_sequences(rows):
    by_session = {}
    for s, t, p, _, _ in rows:
        if s is not None and t is not None:
            by_session.setdefault(s, []).append((t, p))
    pairs, triples = [], []
    for steps in by_session.values():
        pages = [p for _, p in sorted(steps)]
        pairs += list(zip(pages, pages[1:]))
        triples += list(zip(pages, pages[1:], pages[2:]))
    return sorted(pairs), sorted(triples)


def test_neighbours_of_a_hot_session_split_over_partitions(spark):
    rows = _session_rows()
    landed = _landed(spark, rows).repartition(7)
    pairs, triples = _brute_sequences(rows)
    got_pairs = sorted((r.from_page, r.to_page) for r in page_jumps(landed).collect())
    got_triples = sorted(tuple(r) for r in page_triples(landed).collect())
    assert got_pairs == pairs
    assert got_triples == triples


def test_salted_co_click_pairs_match_brute_force(spark):
    rows = _session_rows()
    landed = _landed(spark, rows)
    products = {}
    for s, _, _, p, _ in rows:
        if s is not None and p is not None and p != -1:
            products.setdefault(s, set()).add(p)
    want = {}
    for ps in products.values():
        for a, b in itertools.combinations(sorted(ps), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    # A threshold of 5 products sends the hot session (and a few others) through the salted join.
    got = {(r.product_a, r.product_b): r.sessions for r in co_click_pair_counts(landed, hot_products=5, salts=4).collect()}
    assert got == want


def test_sessionize_merges_runs_across_buckets(spark):
    rnd = random.Random(5)
    events = []
    for user in range(30):
        t = 0
        for _ in range(rnd.randint(1, 40)):
            t += rnd.choice([10, 50, 100, 400, 2000])
            events.append((user, t))
    events.append((99, 5))
    df = spark.createDataFrame(events, "user_id int, t bigint")
    got = sorted(tuple(r) for r in sessionize(df, gap_ms=300, bucket_ms=120).collect())
    want = []
    for user in sorted({u for u, _ in events}):
        times = sorted(t for u, t in events if u == user)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > 300:
                want.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((user, start, prev, n))
    assert got == sorted(want)
    assert df.select(F.sum(F.lit(1))).first()[0] == sum(w[3] for w in want)
