"""Numbering new clusters so that as many rows as possible keep the number they had."""

from __future__ import annotations

from collections.abc import Sequence


def most_kept(overlap: Sequence[Sequence[int]]) -> list[int]:
    """A number for each new cluster, all different, by which most rows keep theirs.

    ``overlap[new][old]`` counts the rows of new cluster ``new`` whose old number is ``old``; there are as many
    new clusters as old ones. New clusters are placed one by one. Each takes the number for which
    moving earlier ones along costs least, found as a shortest path over prices that keep all costs
    positive.
    """
    size = len(overlap)
    price_new, price_old = [0] * size, [0] * size
    holder: list[int | None] = [None] * size
    for new in range(size):
        cost: list[float] = [float("inf")] * size
        came_from: list[int | None] = [None] * size
        done = [False] * size
        row, paid, last = new, 0, None
        while True:
            for old in range(size):
                step = paid - overlap[row][old] - price_new[row] - price_old[old]
                if not done[old] and step < cost[old]:
                    cost[old], came_from[old] = step, last
            last = min((old for old in range(size) if not done[old]), key=cost.__getitem__)
            done[last], paid = True, cost[last]
            if holder[last] is None:
                break
            row = holder[last]
        for old in range(size):
            if done[old] and old != last:
                price_old[old] += cost[old] - paid
                price_new[holder[old]] += paid - cost[old]
        price_new[new] += paid
        while last is not None:
            before = came_from[last]
            holder[last] = new if before is None else holder[before]
            last = before
    numbers = [0] * size
    for old, new in enumerate(holder):
        numbers[new] = old
    return numbers
