"""Small Column helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` evaluated once per row.

    A parser refers to the fields of a split line many times.  Written inline, each
    use would split the line again, and a filter pushed below the projection
    would repeat all of them; binding the array to a lambda variable splits it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def where_derived(df, derived: str, condition: Column, keep: list[str]):
    """Rows of ``df`` where ``condition`` over the struct column ``derived`` holds,
    as the ``keep`` columns followed by the struct's fields.

    A plain filter on a derived column is pushed below the projection that derives
    it, so the derivation runs once for the filter and again for the projection,
    and a filter gets no common-subexpression elimination.  Exploding an optional
    one-element array selects the same rows while the struct is computed once,
    inside the same code-generated stage.
    """
    picked = df.select(*keep, F.explode(F.when(condition, F.array(F.col(derived))))
                       .alias("_row"))
    return picked.select(*keep, "_row.*")
