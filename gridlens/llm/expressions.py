"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often and wherever it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def unused(name: str, *frames: DataFrame) -> str:
    """`name`, with as many underscores before it as make it differ from all columns of the frames."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """An operator on a table that names its own columns with a leading underscore, made safe for tables that have such columns.

    They bear other names while the operator works, and come back under their own.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        aside = {c: f"kept{c}" for c in docs.columns if c.startswith("_")}
        if not aside:
            return operator(docs, *args, **options)
        return operator(docs.withColumnsRenamed(aside), *args, **options).withColumnsRenamed({name: c for c, name in aside.items()})

    return run
