"""Allocate a budget across sources, as capped proportional shares or as whole blocks by the Sainte-Lague method."""

from collections.abc import Sequence

import numpy as np


def allocate_capped_shares(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess until no share exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (budget - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = uncapped & (shares > caps)
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient `votes / (2 * allocated + 1)`; lower indices win ties.

    No party exceeds its cap, and a party without votes gets no seats. Increasing `seats` never reduces a
    party's allocation, so the allocation of any additional seats is the difference between two results.
    """
    caps = np.where(votes > 0, caps, 0)
    seats = min(seats, int(caps.sum()))
    allocated = np.zeros(len(votes), np.int64)
    while (remaining := seats - int(allocated.sum())) > 0:
        active_votes = np.where(allocated < caps, votes, 0)
        # Quotients above this divisor are guaranteed a seat, so they do not need to be ranked.
        divisor_seats = max(
            0, remaining + int(allocated[allocated < caps].sum()) - len(votes)
        )
        guaranteed = np.clip(
            np.ceil(active_votes * divisor_seats / active_votes.sum() - 0.5).astype(
                np.int64
            ),
            allocated,
            caps,
        )
        if (guaranteed > allocated).any():
            allocated = guaranteed
            continue
        quotients = active_votes / (2 * allocated + 1)
        candidates = np.flatnonzero(
            quotients > (active_votes / (2 * allocated + 3)).max()
        )
        allocated[
            candidates[np.argsort(-quotients[candidates], kind="stable")[:remaining]]
        ] += 1
    return allocated
