"""Applying a batch of web requests and publishing the next subscriber version."""

from __future__ import annotations

from firmwatch.operators.common import SUBSCRIBER_COLUMNS, typed_models, typed_subscribers
from firmwatch.operators.lifecycle import BatchResult, apply_request_batch
from firmwatch.sources.store import publish
from firmwatch.sources.tables import Tables


def run_request_batch(t: Tables, out_root: str, version: str) -> BatchResult:
    """Fold the request log into subscribers and publish outcomes, subscribers and confirmations."""
    result = apply_request_batch(t.requests, typed_subscribers(t.subscribers), typed_models(t.models))
    publish(result.outcomes, out_root, "request_outcomes", version)
    publish(result.subscribers.select(*SUBSCRIBER_COLUMNS), out_root, "subscribers", version)
    publish(result.confirmations, out_root, "confirmation_outbox", version)
    return result
