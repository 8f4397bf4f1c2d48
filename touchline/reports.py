"""Registry of reports that can be run by name against a warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans.curated import refresh
from touchline.plans.forecasts import latest_year, market
from touchline.plans.lake import batches, history, profile, retention
from touchline.plans.league import form, ranking, records, standings
from touchline.plans.quality import matches, names, suspicion
from touchline.plans.ratings import elo, networks, season_models
from touchline.plans.sponsorship import choices, returns, risk, track_record
from touchline.sources.layouts import LAKE, MATCHES, OFFERS
from touchline.sources.warehouse import Warehouse

# Input tables are injected by parameter name: matches, offers and lake.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "standings": standings.season_standings,
    "places": ranking.season_rank,
    "tiebreaks": ranking.rank_with_tiebreaks,
    "monthly-standings": ranking.standings_by_month,
    "all-time-table": ranking.all_time_table,
    "head-to-head": records.head_to_head,
    "half-time-swings": records.half_time_swings,
    "home-advantage": records.home_advantage,
    "form": form.rolling_form,
    "unbeaten-runs": form.unbeaten_runs,
    "returns": returns.investment_returns,
    "best-investment": returns.best_investment_report,
    "best-qualifier": returns.best_qualifier,
    "cheapest-qualifier": returns.cheapest_qualifier,
    "recommendation": track_record.recommendation,
    "backtest": track_record.backtest,
    "cutoffs": choices.cutoff_sensitivity,
    "pick-margins": choices.pick_margins,
    "frontier": choices.offer_frontier,
    "portfolio": choices.budget_portfolio,
    "risk": risk.risk_profile,
    "break-even": risk.break_even_targets,
    "returns-at-season-prices": risk.returns_at_season_prices,
    "batches": batches.audit_batches,
    "key-violations": batches.key_violations,
    "duplicate-batches": batches.duplicate_batches,
    "retention": retention.batch_retention,
    "refresh-preview": refresh.preview,
    "reconciliation": history.reconcile,
    "price-history": history.offer_price_history,
    "document-keys": profile.key_profile,
    "match-problems": matches.match_problems,
    "stale-fixtures": matches.stale_fixtures,
    "double-bookings": matches.double_bookings,
    "completeness": matches.season_completeness,
    "suspicious-results": suspicion.suspicious_results,
    "offer-coverage": names.offer_coverage,
    "name-suggestions": names.offer_name_suggestions,
    "missed-returns": names.missed_returns,
    "elo": elo.elo_ratings,
    "adjusted-ratings": season_models.schedule_adjusted_ratings,
    "goal-rates": season_models.goal_rate_model,
    "win-graph": networks.win_graph_rank,
    "networks": networks.team_networks,
    "outcome-forecast": latest_year.match_outcomes,
    "profit-forecast": latest_year.profit_forecast,
    "qualification-forecast": latest_year.qualification_chances,
    "fair-prices": market.fair_prices,
    "styles": market.style_clusters,
}


def summary(name: str) -> str:
    """Return the first line of a report's docstring as its description."""
    return (inspect.getdoc(REPORTS[name]) or "").partition("\n")[0].replace("``", "")


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report against a consistent snapshot of the published tables."""
    report = REPORTS[name]
    snapshot = warehouse.begin()
    parameters = inspect.signature(report).parameters
    tables = (table for table in (MATCHES, OFFERS, LAKE) if table.name in parameters)
    return report(**{table.name: snapshot.read(table) for table in tables})
