"""The spam score separates honeypot submissions from the rest on held-out requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmwatch.operators.spam import score, submission_features, train
from firmwatch.sources.tables import Tables


def auc(pairs: list[tuple[float, bool]]) -> float:
    """Probability that a random positive scores above a random negative (ties count half)."""
    ordered = sorted(pairs)
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ordered[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_held_out_auc(spark, sf001):
    t = Tables(spark, sf001)
    feats = submission_features(t.requests, t.models)
    held_out = F.xxhash64("request_id") % 5 == 0
    model = train(feats.where(~held_out))
    scored = score(feats.where(held_out), model).collect()
    pairs = [(r.score, r.label) for r in scored]
    assert any(y for _, y in pairs) and not all(y for _, y in pairs)
    assert auc(pairs) > 0.8
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
