"""Quarantine invalid matches that distort the reports, and compute the resulting restatement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array

from touchline.functions.football import QUALIFYING_PLACES
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint, run_concurrently
from touchline.operators.merge import has_null
from touchline.operators.ordered import first_row_per_group, with_row_number
from touchline.plans.curated.tables import replace_table
from touchline.plans.lake.parsing import MATCH_MODEL
from touchline.plans.league.ranking import order_by_points
from touchline.plans.league.standings import season_standings
from touchline.plans.quality.matches import stale_fixtures
from touchline.plans.sponsorship.returns import (
    profit_sort_order,
    current_offers,
    add_profit_columns,
)
from touchline.schemas import LEAGUE_MATCHES, MATCH_KEY, SCORES
from touchline.sources.layouts import MATCHES
from touchline.sources.warehouse import Table, Warehouse

# Rows removed from the match table by a repair. Multiple reasons are comma-separated.
QUARANTINED_MATCHES = Table("quarantined_matches", f"{LEAGUE_MATCHES}, reason string")
_REPORT_METRICS = ("games", "points", "rank", "net_profit", "picked")


def find_rows_to_quarantine(matches: DataFrame) -> DataFrame:
    """Return the ``id`` and ``reason`` of each row to quarantine."""
    null_key_rows = matches.where(has_null(MATCH_KEY))
    originals = null_key_rows.groupBy(*MATCH_KEY, *SCORES).agg(F.min("id").alias("id"))
    violations = {
        "copy": null_key_rows.select("id").join(
            originals.select("id"), "id", "left_anti"
        ),
        "plays_itself": matches.where(col("home_team") == col("away_team")),
        "stale_fixture": stale_fixtures(matches),
    }
    labelled = (
        rows.select("id", lit(reason).alias("reason"))
        for reason, rows in violations.items()
    )
    reasons = array_join(sort_array(collect_set("reason")), ",").alias("reason")
    return reduce(DataFrame.union, labelled).groupBy("id").agg(reasons)


def repair_matches(warehouse: Warehouse, matches: DataFrame | None = None) -> None:
    """Publish the match table without the rows flagged by ``find_rows_to_quarantine``.

    ``matches`` defaults to the warehouse's match table. Flagged rows are appended to
    ``QUARANTINED_MATCHES`` in the same transaction, so no row is lost. All other rows keep their
    ids and values, and the repair is idempotent.
    """
    txn = warehouse.begin()
    matches = txn.read(MATCHES) if matches is None else matches
    invalid = checkpoint_for_lookup(find_rows_to_quarantine(matches))
    txn.append(QUARANTINED_MATCHES, lookup(matches, invalid, ["id"]))
    replace_table(txn, MATCH_MODEL, lookup(matches, invalid, ["id"], "left_anti"))
    txn.publish()


def _compute_report_metrics(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the report metrics per season and team in a single scan of the matches."""
    ranked = with_row_number(
        season_standings(matches), ["season"], order_by_points(), "rank"
    )
    with_offers = lookup(ranked, current_offers(offers), ["team"], "left")
    returns = checkpoint(add_profit_columns(with_offers, "goals_favor"))
    most_profitable = first_row_per_group(
        returns.where(col("offer_id").isNotNull()), ["season"], profit_sort_order()
    )
    picks = most_profitable.where(col("rank") <= QUALIFYING_PLACES).selectExpr(
        "season", "team AS pick"
    )
    return lookup(returns, picks, ["season"], "left").selectExpr(
        "season",
        "team",
        "struct(games_played AS games, total_points AS points, rank, net_profit,"
        " team <=> pick AS picked) AS figures",
    )


def compute_restatement(
    before: DataFrame, after: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compare each team's games, points, rank, net profit and pick in ``before`` and ``after``.

    Only teams ranked in ``before`` are included. A team that drops out of the standings has null
    metrics afterwards and is not picked.
    """
    old_metrics, new_metrics = run_concurrently(
        before.sparkSession,
        lambda matches: _compute_report_metrics(matches, offers),
        [before, after],
    )
    join_keys = ["season", "team"]
    joined = old_metrics.toDF(*join_keys, "before").join(
        new_metrics.toDF(*join_keys, "after"), join_keys, "left"
    )
    metric_exprs = (
        f"{stage}.{name} AS {name}_{stage}"
        for name in _REPORT_METRICS
        for stage in ("before", "after")
    )
    report = joined.selectExpr(
        *join_keys, *metric_exprs, "NOT (before <=> after) AS restated"
    )
    return report.fillna({"picked_after": False})
