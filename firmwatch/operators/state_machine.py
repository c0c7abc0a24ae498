"""What one request or maintenance command does to the subscribers it concerns.

Used where events must apply one after another per email: inside the stream's
state and in the day-by-day run.  Subscribers are dictionaries of their columns.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from firmwatch.operators.common import SENTINEL_ID


class Event(NamedTuple):
    """``token`` is a confirmation's id, the id that a submission would create, or a command's target."""

    action: str
    email: str | None
    token: str | None
    mobo: str | None = None
    version: Any = None  # of the product chosen
    released: Any = None  # date of that version
    day: Any = None  # of the event


#: Columns that a command sets, and their values.
COMMANDS = {
    "reset_version": {"givenversion": "1.0.0"},
    "reset_date": {"givendate": "2000/1/14"},
    "verify_user": {"verified": True},
    "make_donator": {"donator": True},
    "delete_user": {},
}


def apply_event(held: list[dict], event: Event) -> list[dict]:
    """The subscribers after an event; ``held`` stays as it is.

    An email's subscriber is the smallest id that has it.  An accepted submission
    creates an unverified subscriber or switches a verified one's product; an
    unsubscribe removes every id with the email, but never the sentinel.
    """
    if event.action in COMMANDS:
        key = "email" if "@" in event.token else "id"
        if event.action == "delete_user":
            return [s for s in held if s[key] != event.token or s["id"] == SENTINEL_ID]
        return [s | COMMANDS[event.action] if s[key] == event.token else s for s in held]
    if event.action == "confirm":
        return [s | {"verified": True} if s["id"] == event.token else s for s in held]
    if event.action == "unsubscribe":
        return [s for s in held if s["email"] != event.email or s["id"] == SENTINEL_ID]
    owner = min((s["id"] for s in held if s["email"] == event.email), default=None)
    if owner is not None:
        chosen = {"mobo": event.mobo, "givenversion": event.version}
        return [s | chosen if s["id"] == owner and s["verified"] else s for s in held]
    new = {
        "id": event.token, "email": event.email, "mobo": event.mobo, "givenversion": event.version, "givendate": event.released,
        "lastcontacted": None, "verified": False, "signupdate": event.day, "donator": False,
    }
    return [*held, new]
