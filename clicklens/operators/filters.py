"""Row filters: allow-lists, thresholds and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allow_list_condition(allow: Mapping[str, Sequence[str] | None],
                         columns: Sequence[str]) -> Column:
    """AND of memberships: every column in ``columns`` must be in its list.

    A column whose list is missing or empty rejects every row, and a null
    value never passes. The lists are literals in the plan, so Catalyst turns
    them into an ``In``/``InSet`` predicate that Parquet can push down.
    """
    cond = F.lit(True)
    for name in columns:
        values = list(allow.get(name) or [])
        if not values:
            return F.lit(False)
        # a null value makes the membership null, which a filter drops
        cond = cond & F.col(name).isin(values)
    return cond


def allow_list_filter(df: DataFrame, allow: Mapping[str, Sequence[str] | None],
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose listed columns each hold an allowed value."""
    return df.filter(allow_list_condition(allow, list(columns or allow.keys())))


def bernoulli_sample(df: DataFrame, fraction: float,
                     seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without replacement; the same seed, input and layout repeat the sample.
    Runs inside each partition with no shuffle.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
