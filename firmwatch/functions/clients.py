"""Client identity for request counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def client_key(ip) -> Column:
    """The client address without its port.

    ``a.b.c.d:port`` gives ``a.b.c.d``; ``[address]:port`` gives the bare address;
    any other text (such as ``::ffff:192.0.2.7``) is kept whole; null stays null.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    v4 = r"^([0-9]{1,3}(?:\.[0-9]{1,3}){3}):[0-9]+\z"
    v6 = r"^\[([^\]]*)\]:[0-9]+\z"
    return (
        F.when(ip.rlike(v4), F.regexp_extract(ip, v4, 1))
        .when(ip.rlike(v6), F.regexp_extract(ip, v6, 1))
        .otherwise(ip)
    )
