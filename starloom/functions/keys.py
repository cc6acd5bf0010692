"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: Column | str, sep: str = "") -> Column:
    """Lowercase hex MD5 of the columns' text joined by ``sep``, each NULL as ''.

    Never NULL. With the default empty separator, different splits of the same text
    collide ('1' + '23' equals '12' + '3'); the songplays key keeps that behaviour.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(sep, *parts) if sep else F.concat(*parts))
