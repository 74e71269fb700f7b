"""Fit user biases and factors on a bounded block of ratings, holding item parameters fixed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RatingBlock:
    """A block of ``ratings`` and its items (``films``), with each rating's user and item index.

    Only ``hot`` users span multiple blocks. If given, ``totals`` holds their global sums, one row
    per call to ``sum_by_user``. Their partial sums for this block are recorded in ``hot_parts``.
    """

    def __init__(
        self,
        ratings: pa.Table,
        films: pa.Table,
        hot: Sequence[int],
        totals: np.ndarray | None,
    ) -> None:
        self.ratings, self.films = ratings, films
        self.user_ids = pc.unique(ratings["user_id"])
        self.user_of = (
            pc.index_in(ratings["user_id"], self.user_ids).to_numpy().astype(np.intp)
        )
        self.film_of = (
            pc.index_in(ratings["item_id"], films["item_id"]).to_numpy().astype(np.intp)
        )
        hot_indices = pc.index_in(pa.array(hot, self.user_ids.type), self.user_ids)
        self.hot_here = np.flatnonzero(hot_indices.is_valid())
        self._hot_places = hot_indices.drop_null().to_numpy()
        self._totals, self.hot_parts = totals, []

    def column(self, name: str) -> np.ndarray:
        """Return one value per rating from ``ratings``, falling back to a lookup in ``films``."""
        if name in self.ratings.column_names:
            return self.ratings[name].to_numpy()
        return self.films[name].to_numpy()[self.film_of]

    def sum_by_user(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return global sums or counts by user. ``values`` must not depend on earlier user sums."""
        sums = np.bincount(self.user_of, values)
        self.hot_parts.append(sums[self._hot_places])
        if self._totals is not None:
            sums[self._hot_places] = self._totals[
                len(self.hot_parts) - 1, self.hot_here
            ]
        return sums

    def sum_by_film(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return this block's partial sums or counts by item."""
        return np.bincount(self.film_of, values, len(self.films))


def system_parts(block: RatingBlock, penalty: float) -> pa.Table:
    """Return per-item partial sums for the item bias linear system.

    ``n`` is the rating count, ``pull`` sums ``1 / (user's rating count + penalty)``, and
    ``remainder`` sums the residuals after fitting only user biases.
    """
    centred = block.column("centred")
    weights = 1 / (block.sum_by_user() + penalty)
    biases = block.sum_by_user(centred) * weights
    terms = {
        "n": None,
        "pull": weights[block.user_of],
        "remainder": centred - biases[block.user_of],
    }
    sums = {name: block.sum_by_film(values) for name, values in terms.items()}
    return pa.table({"item_id": block.films["item_id"], **sums})


def echo_parts(block: RatingBlock, penalty: float) -> pa.Table:
    """Return each item's ``echo``: its users' total bias decrease if item biases rise by ``step``."""
    user_deltas = block.sum_by_user(block.column("step")) / (
        block.sum_by_user() + penalty
    )
    delta_sums = block.sum_by_film(user_deltas[block.user_of])
    return pa.table({"item_id": block.films["item_id"], "echo": delta_sums})


def user_effects(block: RatingBlock, penalty: float) -> pa.Table:
    """Return each user's rating count ``n`` and optimal bias ``x``, given the item biases ``x``."""
    n = block.sum_by_user()
    sums = block.sum_by_user(block.column("centred") - block.column("x"))
    return pa.table({"user_id": block.user_ids, "n": n, "x": sums / (n + penalty)})


def _accumulate_normal_equations(
    sum_by: Callable[[np.ndarray], np.ndarray],
    centred: np.ndarray,
    fixed: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the upper triangle of the Gram matrix, then the right-hand side, one row per term."""
    features = [np.ones(len(centred)), *fixed[1:]]
    residuals = centred - fixed[0]
    products = [
        sum_by(features[a] * features[b])
        for a, b in zip(*np.triu_indices(len(features)))
    ]
    return np.array(products + [sum_by(feature * residuals) for feature in features])


def solve_ridge(sums: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Solve each column's normal equations, returning a row of biases and one row per factor."""
    size = len(penalties)
    upper = np.triu_indices(len(penalties))
    products, rhs = np.hsplit(sums.T, [len(upper[0])])
    gram = np.empty((len(products), size, size))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
    # Extreme ratings can round the penalties away; diagonal jitter keeps the system nonsingular.
    gram *= 1 + 1e-13 * np.eye(size)
    gram += np.diag(penalties)
    return np.linalg.solve(gram, rhs[..., None])[..., 0].T


def user_factors(
    block: RatingBlock, names: Sequence[str], penalties: Sequence[float]
) -> pa.Table:
    """Solve for each user's bias and factors, given the item parameter columns in ``names``."""
    sums = _accumulate_normal_equations(
        block.sum_by_user, block.column("centred"), list(map(block.column, names))
    )
    return pa.table(
        [block.user_ids, *solve_ridge(sums, penalties)], ["user_id", *names]
    )


def film_equations(
    block: RatingBlock, names: Sequence[str], penalties: Sequence[float]
) -> pa.Table:
    """Refit the users and return the terms ``s0``, ``s1``, ... of each item's normal equations."""
    users = user_factors(block, names, penalties)
    fixed = [users[name].to_numpy()[block.user_of] for name in names]
    sums = _accumulate_normal_equations(
        block.sum_by_film, block.column("centred"), fixed
    )
    return pa.table(
        {"item_id": block.films["item_id"], **{f"s{k}": s for k, s in enumerate(sums)}}
    )


def fold_errors(
    block: RatingBlock, means: Sequence[float | None], penalties: Sequence[float]
) -> pa.Table:
    """Return the cross-validated sum of squared errors over ``n`` ratings per penalty index ``k``.

    ``means`` and the item ``counts`` and ``totals`` have one entry per fold, excluding that fold.
    """
    counts, totals = (
        pc.list_flatten(block.films[name]).to_numpy().reshape(-1, len(means)).T
        for name in ("counts", "totals")
    )
    n, sse = 0, np.zeros(len(penalties))
    for fold, mean in enumerate(means):
        if mean is None:
            continue
        centred = block.column("rating") - mean
        train_mask = block.column("fold") != fold
        test_indices = np.flatnonzero(~train_mask)
        test_users = block.user_of[test_indices]
        n = n + len(test_indices)
        item_sum = totals[fold] - counts[fold] * mean
        item_n = np.maximum(counts[fold], 1)
        user_n = np.maximum(block.sum_by_user(train_mask)[test_users], 1)
        for k, penalty in enumerate(penalties):
            residuals = centred - (item_sum / (item_n + penalty))[block.film_of]
            errors, residuals[test_indices] = residuals[test_indices], 0
            errors -= block.sum_by_user(residuals)[test_users] / (user_n + penalty)
            sse[k] += np.square(errors).sum()
    penalty_indices = np.arange(len(penalties), dtype=np.int32)
    return pa.table(
        {"k": penalty_indices, "n": np.full(len(penalties), n), "squares": sse}
    )
