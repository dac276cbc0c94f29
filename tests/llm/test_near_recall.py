"""Near copies at the very limit of what counts as near, on random words made up for this test."""

from __future__ import annotations

import random

from fanin.llm import near_dedup


def test_scattered_changes_up_to_the_limit_are_found(spark):
    rng = random.Random(1)
    fresh = lambda n: [f"w{rng.getrandbits(30)}" for _ in range(n)]
    rows = []
    for i in range(400):
        first = fresh(rng.choice([60, 200, 500]))
        copy = list(first)
        for place in rng.sample(range(len(copy)), len(copy) // 10):
            copy[place] = fresh(1)[0]
        assert near_dedup.near(first, copy)
        rows += [(2 * i, " ".join(first)), (2 * i + 1, " ".join(copy))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    linked = {(r.keep_id, r.doc_id) for r in found.where("NOT kept").collect()}
    assert linked <= {(2 * i, 2 * i + 1) for i in range(400)} and len(linked) >= 380
