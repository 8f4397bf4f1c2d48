"""Elo and PageRank for one network of teams that is small enough for the memory of a task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from touchline.operators.components_in_task import encode_nodes
from touchline.operators.fixed_point_in_task import solve_fixed_point

# The functions travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A lead of this many points makes a team ten times as likely to win as to lose.
SCALE = 400.0

DAMPING = 0.85
SCORE_TOLERANCE = 3e-8


def home_rating_delta(n, result, host_rating, guest_rating):
    """What the host gains and the guest loses over ``n`` matches; for arrays or columns."""
    return K_FACTOR * (result - n / (1 + 10 ** ((guest_rating - host_rating) / SCALE)))


def elo_of_network(meetings: pa.Table) -> pa.Table:
    """The final and peak ratings of teams that only ever play each other."""
    meetings = meetings.sort_by("month")
    teams, (hosts, guests) = encode_nodes(meetings["home_team"], meetings["away_team"])
    month, n, result = (meetings[name].to_numpy() for name in ("month", "n", "result"))
    rating = np.full(len(teams), INITIAL_RATING)
    peak = rating.copy()
    for rows in np.split(np.arange(len(month)), np.flatnonzero(np.diff(month)) + 1):
        with np.errstate(over="ignore"):
            gain = home_rating_delta(
                n[rows], result[rows], rating[hosts[rows]], rating[guests[rows]]
            )
        np.add.at(rating, hosts[rows], gain)
        np.subtract.at(rating, guests[rows], gain)
        np.maximum(peak, rating, out=peak)
    n_matches = np.bincount(np.append(hosts, guests), np.tile(n, 2)).astype("int64")
    return pa.table(
        {"team": teams, "n_matches": n_matches, "rating": rating, "peak_rating": peak}
    )


def scores_of_network(defeats: pa.Table) -> pa.Table:
    """The score at which each team settles when every loser passes each winner its ``share``."""
    teams, (losers, winners) = encode_nodes(defeats["loser"], defeats["winner"])
    share = defeats["share"].to_numpy()

    def step(score: np.ndarray) -> np.ndarray:
        return 1 - DAMPING + np.bincount(winners, share * score[losers], len(teams))

    return pa.table(
        {
            "team": teams,
            "score": solve_fixed_point(np.ones(len(teams)), step, SCORE_TOLERANCE),
        }
    )
