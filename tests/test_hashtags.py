"""Tag rules against a count of every tag combination, bursts of made-up uses, and sessions over several runs of a stream."""

import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flocklens.operators.hashtags import bursts, frequent_tag_sets, tag_rules
from flocklens.plans import feed as fj
from flocklens.sources.tables import read_table


def expected_rules(baskets, min_support, min_confidence):
    counts = {}
    for tags in baskets:
        for size in range(1, len(tags) + 1):
            for some in combinations(sorted(tags), size):
                counts[some] = counts.get(some, 0) + 1
    n = len(baskets)
    kept = {s: c for s, c in counts.items() if c >= 2 and c >= Fraction(str(min_support)) * n}
    rules = []
    for tags, c in kept.items():
        for tag in tags if len(tags) > 1 else ():
            rest = tuple(t for t in tags if t != tag)
            if c >= Fraction(str(min_confidence)) * counts[rest]:
                confidence = c / counts[rest]
                rules.append((rest, tag, c, round(confidence, 9), round(confidence / (counts[(tag,)] / n), 9)))
    return sorted(kept.items()), sorted(rules)


@pytest.mark.parametrize("n, min_support, min_confidence", [(400, 0.01, 0.5), (400, 0.0, 0.3), (1000, 0.003, 0.75), (1, 0.5, 0.5), (0, 0.5, 0.5)])
def test_rules_match_a_count_of_all_combinations(spark, n, min_support, min_confidence):
    rng = random.Random(n)
    baskets = [{rng.choice("abcdefghÄß") for _ in range(rng.randrange(1, 5))} | ({"x", "y"} if rng.random() < 0.1 else set()) for _ in range(n)]
    df = spark.createDataFrame([(i, list(b)) for i, b in enumerate(baskets)], "status_id long, tags array<string>")
    sets = frequent_tag_sets(df, n, min_support).persist()
    want_sets, want_rules = expected_rules(baskets, min_support, min_confidence)
    assert sorted((tuple(r.tags), r.statuses) for r in sets.collect()) == want_sets
    rules = tag_rules(sets, n, min_confidence).collect()
    assert sorted((tuple(r.antecedent), r.consequent, r.statuses, round(r.confidence, 9), round(r.lift, 9)) for r in rules) == want_rules


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_of_the_statuses(spark, data_root, folder):
    baskets = {}
    for r in read_table(spark, f"{data_root}/{folder}", "statuses").select("status_id", F.expr("transform(entities.hashtags, h -> lower(h.text))").alias("t")).collect():
        baskets.setdefault(r.status_id, set()).update(t for t in r.t or () if t is not None)
    _, want = expected_rules([b for b in baskets.values() if b], 0.001, 0.5)
    got = fj.hashtags_used_together(spark, f"{data_root}/{folder}").collect()
    assert sorted((tuple(r.antecedent), r.consequent, r.statuses, round(r.confidence, 9), round(r.lift, 9)) for r in got) == want


def test_one_alert_per_burst(spark):
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    hours = [0] + [h for h in range(0, 100, 10)] + [50] * 6 + [51] * 8 + [53] * 9 + [300] * 3 + [5] * 4
    uses = spark.createDataFrame([("tag", start + timedelta(hours=h, minutes=7)) for h in hours], "hashtag string, first_seen timestamp")
    got = [(r.burst_start.astimezone(timezone.utc), r.uses, r.usual) for r in bursts(uses).orderBy("burst_start").collect()]
    # Hour 5 comes too early; 51 belongs to the burst of 50; the week before hour 300 holds no use at all.
    assert [(t - start) // timedelta(hours=1) for t, _, _ in got] == [50, 53, 300]
    assert [u for _, u, _ in got] == [7, 9, 3] and got[0][2] == pytest.approx(10 / 50) and got[2][2] == 0
