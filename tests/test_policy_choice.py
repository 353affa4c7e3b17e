"""The search for policies and the swap between policy and model, against plain Python."""
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from advancescore.functions import rules as R
from advancescore.plans import eligibility
from advancescore.plans.assembly import subscriber_table


def plain_search(rows, names):
    """Unbeaten (requests, positive) pairs with their smallest policy."""
    best = {}
    for size in range(1, len(names) + 1):
        for policy in combinations(sorted(names), size):
            hit = [r["STATUS"] == 1 for r in rows if (r["AMOUNT"] or 0) > 0 and all(r[n] == 1 for n in policy)]
            if hit:
                best.setdefault((len(hit), sum(hit)), "+".join(policy))
    pairs = {pair: Fraction(pair[1], pair[0]) for pair in best}
    return {(best[p], *p) for p, share in pairs.items() if not any(q[0] >= p[0] and other >= share and (q[0], other) != (p[0], share) for q, other in pairs.items())}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_policy_search_against_all_combinations(spark, request, folder):
    names = list(R.all_rules())[3:11]
    flagged = eligibility.add_flags(subscriber_table(spark, request.getfixturevalue(folder)), R.all_rules()).cache()
    rows = flagged.select("SEGMENT", "AMOUNT", "STATUS", *names).collect()
    got = eligibility.best_policies(flagged, names).collect()
    for segment in {r["SEGMENT"] for r in rows}:
        expected = plain_search([r for r in rows if r["SEGMENT"] == segment], names)
        assert {(r["RULES"], r["REQUESTS"], r["POSITIVE"]) for r in got if r["SEGMENT"] == segment} == expected


def test_policy_search_over_all_rules_rises_as_it_narrows(spark, small_dir):
    rows = eligibility.policy_search(spark, small_dir).collect()
    for segment in {r["SEGMENT"] for r in rows}:
        shares = [r["POSITIVE_SHARE"] for r in sorted((r for r in rows if r["SEGMENT"] == segment), key=lambda r: -r["REQUESTS"])]
        assert shares == sorted(set(shares))


def test_requests_pass_as_if_their_amount_had_been_asked(spark, small_dir):
    wide = subscriber_table(spark, small_dir)
    requests = spark.createDataFrame([(r["ISDN"], a) for r in wide.where("ISDN IS NOT NULL").limit(40).collect() for a in (0, 5000, 50000)] + [("unknown", 1)], "ISDN string, AMOUNT bigint")
    got = {(r["ISDN"], r["AMOUNT"]): r["POLICY"] for r in eligibility.would_pass(wide, requests).collect()}
    for amount in (0, 5000, 50000):
        passing = {r["ISDN"] for r in eligibility.eligible(eligibility.add_flags(wide.withColumn("AMOUNT", F.lit(amount)))).select("ISDN").collect()}
        assert all(got[i, a] == (i in passing) for i, a in got if a == amount)
    assert got["unknown", 1] is False
