"""Nearest-neighbour search for comparable sales. Runs on executors and imports nothing from this package.

A *cell* contains the subject sales for one market and period, plus the candidates from that period and
the previous one. All cells in a task are searched together, one day of the period at a time, by binary
search over the candidates in that day's lookback window. Each subject is compared with only a few candidates.
"""

import numpy as np
import pyarrow as pa

UNKNOWN_GAP = np.uint64(2**64 - 2)
NO_OFFER = np.uint64(2**64 - 1)


def find_nearest_candidates(
    rows: pa.Table,
    cell_columns: tuple[str, ...],
    subject_columns: tuple[str, ...],
    count: int,
    lookback_days: int,
) -> pa.Table:
    """Return the top `count` candidates per subject, with `rank`, `row_id`, `offer_day`, `price` and `area_gap`.

    Rows have a `period`, `day` and `area` (0 if unknown). Each is a subject (`asks`), a candidate (`offered`) or both.
    """
    tiebreak_order = [
        ("day", "descending"),
        ("sale_price", "ascending"),
        ("unique_row_id", "ascending"),
    ]
    rows = rows.sort_by(
        [(name, "ascending") for name in cell_columns] + tiebreak_order,
        null_placement="at_start",
    )
    keys = [rows[name].to_numpy() for name in cell_columns]
    cell_id = np.cumsum(
        np.concatenate([[False], np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    )
    day_offset = rows["day"].to_numpy() - rows["period"].to_numpy() * lookback_days
    area = rows["area"].to_numpy()
    is_candidate = rows["offered"].to_numpy()
    area_rank = np.unique(area, return_inverse=True)[1]
    # The stable sort preserves the tiebreak order among candidates with the same key.
    asc_key = cell_id * len(rows) + area_rank
    desc_key = cell_id * len(rows) + len(rows) - 1 - area_rank
    candidates = np.flatnonzero(is_candidate)
    with_area = candidates[area[candidates] > 0]
    without_area = candidates[area[candidates] == 0]
    by_area_asc, by_area_desc = (
        with_area[np.argsort(key[with_area], kind="stable")]
        for key in (asc_key, desc_key)
    )

    def search_candidates(
        sorted_idx: np.ndarray,
        key: np.ndarray,
        subjects: np.ndarray,
        side: str = "left",
    ) -> np.ndarray:
        """Return the next `count` candidates from each subject's key, within its cell and window, padded with -1."""
        current_day = day_offset[subjects[0]]
        window = sorted_idx[
            (day_offset[sorted_idx] < current_day)
            & (day_offset[sorted_idx] >= current_day - lookback_days)
        ]
        positions = np.searchsorted(key[window], key[subjects], side)[
            :, None
        ] + np.arange(count)
        matches = np.append(window, -1)[np.minimum(positions, len(window))]
        return np.where(cell_id[matches] == cell_id[subjects, None], matches, -1)

    pairs = [np.zeros((3, 0), np.int64)]
    all_subjects = np.flatnonzero(rows["asks"].to_numpy())
    for current_day in np.unique(day_offset[all_subjects]):
        subjects = all_subjects[day_offset[all_subjects] == current_day]
        larger = search_candidates(by_area_asc, asc_key, subjects)
        smaller = search_candidates(by_area_desc, desc_key, subjects, "right")
        latest = np.hstack(
            [search_candidates(with_area, cell_id, subjects), np.full_like(larger, -1)]
        )
        nearest = np.where(
            area[subjects, None] > 0, np.hstack([larger, smaller]), latest
        )
        matches = np.sort(
            np.hstack([nearest, search_candidates(without_area, cell_id, subjects)]),
            axis=1,
        )
        gaps = np.where(
            matches < 0,
            NO_OFFER,
            _compute_area_gaps(area[subjects, None], area[matches]),
        )
        top_matches = np.take_along_axis(
            matches, np.argsort(gaps, axis=1, kind="stable")[:, :count], axis=1
        )
        subject_pos, rank_pos = np.nonzero(top_matches >= 0)
        pairs.append(
            [subjects[subject_pos], rank_pos + 1, top_matches[subject_pos, rank_pos]]
        )

    subject_idx, rank, candidate_idx = np.hstack(pairs)
    gaps = _compute_area_gaps(area[subject_idx], area[candidate_idx])
    columns = {name: rows[name].take(subject_idx) for name in subject_columns} | {
        "rank": rank.astype(np.int32)
    }
    for name, source in (
        ("row_id", "unique_row_id"),
        ("offer_day", "day"),
        ("price", "sale_price"),
    ):
        columns[name] = rows[source].take(candidate_idx)
    return pa.table(
        columns
        | {"area_gap": pa.array(gaps.astype(np.int64), mask=gaps == UNKNOWN_GAP)}
    )


def _compute_area_gaps(area: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(
        (area > 0) & (other > 0), np.abs(area - other).astype(np.uint64), UNKNOWN_GAP
    )
