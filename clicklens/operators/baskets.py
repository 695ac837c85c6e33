"""The best new items for baskets of items, scored block by block.

A basket is a sorted array of item ids. An item scores its own ``share`` plus
``strength`` of each basket item times the number of holders that both items
have in common. Baskets are dealt over blocks and the facts about items go once
to each block, so the many sums of a basket never leave the task that adds them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 64
#: Facts that one task holds at most, about; more are dealt over parts by item.
FACTS_IN_PART = 5_000_000

NEAR, HELD, ITEM = 0, 1, 2


class _Scores:
    """Scores of the candidates among ``facts`` (kind, item_id, other, value).

    Items held by the same holders gain the same from them. So that gain is
    computed per set of holders, and for baskets of at most ``small`` items only
    the ``n + small`` items with the largest share of each set are looked at.
    """

    def __init__(self, facts: pd.DataFrame, n: int, small: int):
        self.n, self.small = n, small
        near = facts[facts.kind == NEAR].sort_values("item_id")
        held = facts[facts.kind == HELD].sort_values(["item_id", "other"])
        self._read_holders(held)
        items = facts[facts.kind == ITEM].sort_values(["value", "item_id"], ascending=[False, True])
        sets = self._sets_of(items.item_id.to_numpy())
        place = pd.Series(sets).groupby(sets).cumcount().to_numpy()
        front = ((sets == len(self.sets)) | (place < n + small)
                 | np.isin(items.item_id.to_numpy(), near.other.to_numpy()))
        order = np.argsort(~front, kind="stable")
        self.front = int(front.sum())
        self.items = items.item_id.to_numpy()[order]
        self.share, self.set = items.value.to_numpy()[order], sets[order]
        self.index = pd.Index(self.items)
        self.near_item, self.near_value = near.item_id.to_numpy(), near.value.to_numpy()
        self.near_place = self.index.get_indexer(near.other.to_numpy())
        self.alike = lru_cache(maxsize=200)(self._alike)

    def _read_holders(self, held: pd.DataFrame) -> None:
        items, first = np.unique(held.item_id.to_numpy(), return_index=True)
        self.held = pd.Index(items)
        self.strength = held.value.to_numpy()[first]
        labels: dict[bytes, int] = {}
        self.sets: list[np.ndarray] = []
        self.held_set = np.empty(len(first), dtype=np.int64)
        for i, holders in enumerate(np.split(held.other.to_numpy(), first[1:])[:len(first)]):
            self.held_set[i] = labels.setdefault(holders.tobytes(), len(labels))
            if len(labels) > len(self.sets):
                self.sets.append(holders)
        of_holder: dict[int, list[int]] = {}
        for label, holders in enumerate(self.sets):
            for holder in holders.tolist():
                of_holder.setdefault(holder, []).append(label)
        self.sets_of_holder = {holder: np.array(sets) for holder, sets in of_holder.items()}

    def _sets_of(self, items: np.ndarray) -> np.ndarray:
        """The label of each item's set; the number of sets for items without one."""
        place = self.held.get_indexer(items)
        return np.append(self.held_set, len(self.sets))[place]

    def _alike(self, label: int) -> np.ndarray:
        """Holders in common with each set, where there are two at least."""
        common = np.bincount(np.concatenate([self.sets_of_holder[h]
                                             for h in self.sets[label].tolist()]),
                             minlength=len(self.sets))
        return np.where(common >= 2, common, 0)

    def best(self, basket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best items that are not in the basket, with their scores."""
        reach = self.front if len(basket) <= self.small else len(self.items)
        score = self.share[:reach].copy()
        for low, high in zip(np.searchsorted(self.near_item, basket, "left"),
                             np.searchsorted(self.near_item, basket, "right")):
            score[self.near_place[low:high]] += self.near_value[low:high]
        held = self.held.get_indexer(basket)
        held = held[held >= 0]
        if len(held):
            strength = np.bincount(self.held_set[held], weights=self.strength[held])
            gain = np.zeros(len(self.sets) + 1)
            for label in np.unique(self.held_set[held]).tolist():
                gain[:-1] += strength[label] * self.alike(label)
            score += gain[self.set[:reach]]
        own = self.index.get_indexer(basket)
        score[own[(own >= 0) & (own < reach)]] = -np.inf
        least = np.partition(score, reach - self.n)[reach - self.n] if reach > self.n else -np.inf
        found = np.flatnonzero((score >= least) & (score > -np.inf))
        found = found[np.lexsort((self.items[found], -score[found]))][:self.n]
        return self.items[found], score[found]


def _best_in_block(n: int, small: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(baskets: pd.DataFrame, facts: pd.DataFrame) -> pd.DataFrame:
        lists = []
        if len(baskets) and len(facts):
            scores = _Scores(facts, n, small)
            lists = [(basket, *scores.best(np.asarray(basket))) for basket in baskets.basket]
        return pd.DataFrame(lists, columns=["basket", "items", "scores"])
    return best


def best_for_baskets(baskets: DataFrame, items: DataFrame, near: DataFrame, holders: DataFrame,
                     n: int, small: int = 100) -> DataFrame:
    """Per ``basket`` its ``n`` best new items: arrays ``items`` and ``scores``.

    ``baskets`` has distinct arrays. ``items`` has the candidates with their
    ``share`` and ``strength``. ``near`` counts common holders (``more``) of
    item_id and partner_id, both ways; ``holders`` lists further ones
    (``users``) per item, of which pairs with one in common count nothing.
    With very many facts a basket gets several rows, each over a part of the
    items: the best of all are among them.
    """
    strength = items.select("item_id", "strength")
    parts = 1 + near.count() // FACTS_IN_PART

    def part(item: str):
        return F.pmod(F.xxhash64(item), F.lit(parts)).cast("int").alias("part")

    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    held = holders.join(strength, on="item_id").select("item_id", "strength",
                                                       F.explode("users").alias("other"))
    kinds = [
        near.join(strength, on="item_id").select(
            part("partner_id"), F.lit(NEAR).alias("kind"), "item_id",
            F.col("partner_id").alias("other"), (F.col("more") * F.col("strength")).alias("value")),
        held.select(every_part, F.lit(HELD).alias("kind"), "item_id", "other",
                    F.col("strength").alias("value")),
        items.select(part("item_id"), F.lit(ITEM).alias("kind"), "item_id",
                     F.lit(0).cast("bigint").alias("other"), F.col("share").alias("value"))]
    facts = reduce(DataFrame.unionByName, kinds).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    dealt = baskets.select("basket", F.pmod(F.xxhash64("basket"), F.lit(BLOCKS)).cast("int")
                           .alias("block"), every_part)
    return (dealt.groupBy("block", "part").cogroup(facts.groupBy("block", "part"))
            .applyInPandas(_best_in_block(n, small),
                           "basket array<bigint>, items array<bigint>, scores array<double>"))
