"""Incrementally maintained views of standings, overdue results and sponsorship break-even.

Each micro-batch writes new revisions of only the output rows that it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.football import has_final_score
from touchline.functions.instants import to_utc_date, to_utc_midnight
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint, repartition_if_few_splits
from touchline.plans.curated.feed import quarantine_reason
from touchline.plans.lake.parsing import clean_sheet_rows
from touchline.plans.league.standings import (
    COUNTER_EXPRESSIONS,
    explode_by_team,
    standings_from_counters,
    aggregate_counters,
)
from touchline.plans.sponsorship.returns import current_offers, add_profit_columns
from touchline.schemas import (
    AMOUNTS,
    FINAL_SCORES,
    MATCH_KEY,
    MATCH_KEY_TYPES,
    STANDINGS,
)
from touchline.sources.layouts import (
    MATCH_MONTH_PARTITIONING,
    SEASON_YEAR_PARTITIONING,
    month_partition,
)
from touchline.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    parse_partition_periods,
)
from touchline.streaming.runner import start_job
from touchline.streaming.summaries import AggregateTable

# A result is due this many days after 00:00 UTC on the day of the match.
REPORTING_DEADLINE_DAYS = 3

_TEAM_KEY = ("season", "team")
_WATERMARK_KEY = "overdue_results_clock"

_STANDINGS_AGG = AggregateTable.revised(
    Table("live_standings", f"{STANDINGS}, revision bigint", SEASON_YEAR_PARTITIONING),
    [column.split()[0] for column in STANDINGS.split(", ")[len(_TEAM_KEY) :]],
)
_RESULTS_AGG = AggregateTable(
    Table(
        "live_results",
        f"{MATCH_KEY_TYPES}, final_score_home int, final_score_away int, "
        "version struct<received_at: timestamp, row_id: bigint>",
        MATCH_MONTH_PARTITIONING,
    ),
    {
        **{score: f"max_by({score}, version)" for score in FINAL_SCORES},
        "version": "max(version)",
    },
)
_TEAM_TOTALS_AGG = AggregateTable(
    Table(
        "live_tallies",
        ", ".join(
            [
                "season string, team string",
                *(f"{name} bigint" for name in COUNTER_EXPRESSIONS),
            ]
        ),
        SEASON_YEAR_PARTITIONING,
    ),
    {name: f"sum({name})" for name in COUNTER_EXPRESSIONS},
)

_REPORT_TYPES = f"{MATCH_KEY_TYPES}, announced_at timestamp, reported_at timestamp"
# A revision with a null status clears the overdue flag.
_OVERDUE_RESULTS_AGG = AggregateTable.revised(
    Table(
        "overdue_results",
        f"{_REPORT_TYPES}, status string, revision bigint",
        MATCH_MONTH_PARTITIONING,
    ),
    ["announced_at", "reported_at", "status"],
)
_FIXTURE_REPORTS_AGG = AggregateTable(
    Table("fixture_reports", _REPORT_TYPES, MATCH_MONTH_PARTITIONING),
    {"announced_at": "min(announced_at)", "reported_at": "min(reported_at)"},
)

_BREAK_EVEN_AGG = AggregateTable.revised(
    Table(
        "break_even",
        "season string, team string, goals bigint, net_profit decimal(38,2), "
        "break_even_date date, revision bigint",
        SEASON_YEAR_PARTITIONING,
    ),
    ["goals", "net_profit", "break_even_date"],
)
_DAILY_GOALS_AGG = AggregateTable(
    Table(
        "daily_goals",
        "season string, team string, match_date date, scored bigint",
        SEASON_YEAR_PARTITIONING,
    ),
    {"scored": "sum(scored)"},
)


def _update_standings(change: Transaction, batch: DataFrame) -> None:
    valid_df = (
        clean_sheet_rows(repartition_if_few_splits(batch, "row_id"))
        .where(quarantine_reason().isNull())
        .withColumn("version", when(has_final_score(), struct("received_at", "row_id")))
    )
    updates_df = checkpoint_for_lookup(_RESULTS_AGG.fold(valid_df))
    month_partitions = _RESULTS_AGG.add(change, updates_df)

    old_results_df = _RESULTS_AGG.published(
        change, month_partitions, updates_df.select(*MATCH_KEY)
    )
    new_results_df = _RESULTS_AGG.fold(old_results_df.unionByName(updates_df))
    changelog_df = old_results_df.withColumn("weight", lit(-1)).unionByName(
        new_results_df.withColumn("weight", lit(1))
    )
    deltas_df = checkpoint_for_lookup(aggregate_counters(changelog_df, "weight"))
    totals_df = _TEAM_TOTALS_AGG.current(
        change, _TEAM_TOTALS_AGG.add(change, deltas_df), deltas_df.select(*_TEAM_KEY)
    )
    _STANDINGS_AGG.revise(change, standings_from_counters(totals_df))


def track_standings(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_standings`` incrementally from the row feed.

    Only the matches in a micro-batch are aggregated: each match's previous result is retracted
    from its teams' totals and its current result is added, so a correction can remove points.
    """
    return start_job(warehouse, "standings", sheet_rows, _update_standings, every)


def live_standings(warehouse: Warehouse) -> DataFrame:
    """Return the league standings last committed by ``track_standings``."""
    return _STANDINGS_AGG.read(warehouse.begin()).drop("revision")


def _update_overdue(change: Transaction, batch: DataFrame) -> None:
    cleaned_df = checkpoint(
        clean_sheet_rows(
            repartition_if_few_splits(batch, "row_id"), keep=["received_at"]
        )
    )
    received_at = col("received_at")
    prev_watermark = timestamp_micros(
        lit(change.marks.get(_WATERMARK_KEY)).cast("bigint")
    )
    watermark_expr = greatest(F.max(received_at), prev_watermark)
    change.marks[_WATERMARK_KEY], *due_month_bounds = cleaned_df.agg(
        unix_micros(watermark_expr),
        *(
            month_partition(to_utc_date(ts) - REPORTING_DEADLINE_DAYS)
            for ts in (prev_watermark, watermark_expr)
        ),
    ).first()

    valid_df = cleaned_df.where(quarantine_reason().isNull()).withColumns(
        {
            "announced_at": when(~has_final_score(), received_at),
            "reported_at": when(has_final_score(), received_at),
        }
    )
    updates_df = checkpoint_for_lookup(_FIXTURE_REPORTS_AGG.fold(valid_df))
    affected_df = _FIXTURE_REPORTS_AGG.current(
        change,
        _FIXTURE_REPORTS_AGG.add(change, updates_df),
        updates_df.select(*MATCH_KEY),
    )

    # Matches with no new rows can also become overdue when the watermark passes their deadline.
    watermark = timestamp_micros(lit(change.marks[_WATERMARK_KEY]).cast("bigint"))
    due_partitions = [
        partition
        for partition in change.folders(_FIXTURE_REPORTS_AGG.table)
        if due_month_bounds[0]
        <= parse_partition_periods(partition)[0]
        <= due_month_bounds[1]
    ]
    start_date, end_date = (
        to_utc_date(ts) - REPORTING_DEADLINE_DAYS for ts in (prev_watermark, watermark)
    )
    deadline = to_utc_midnight(col("match_date") + REPORTING_DEADLINE_DAYS)
    is_newly_due = col("match_date").between(start_date, end_date) & (
        deadline >= prev_watermark
    )
    reports_df = _FIXTURE_REPORTS_AGG.fold(
        affected_df.unionByName(
            change.read(_FIXTURE_REPORTS_AGG.table, due_partitions, is_newly_due)
        )
    )

    reported_at = col("reported_at")
    status = when(reported_at.isNull(), "missing").when(reported_at > deadline, "late")
    due_df = reports_df.where(col("announced_at").isNotNull() & (deadline < watermark))
    _OVERDUE_RESULTS_AGG.revise(change, due_df.withColumn("status", status))


def track_overdue_results(
    warehouse: Warehouse, sheet_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``overdue_results``: announced matches that were not reported by their deadline.

    The watermark is the latest ``received_at`` in the feed, so a backlog causes no false positives.
    """
    return start_job(warehouse, "overdue_results", sheet_rows, _update_overdue, every)


def overdue_results(warehouse: Warehouse) -> DataFrame:
    """Return the matches currently flagged by ``track_overdue_results``."""
    return (
        _OVERDUE_RESULTS_AGG.read(warehouse.begin())
        .where(col("status").isNotNull())
        .drop("revision")
    )


def _update_break_even(
    change: Transaction, batch: DataFrame, offers: DataFrame
) -> None:
    new_goals_df = checkpoint(
        _DAILY_GOALS_AGG.fold(
            explode_by_team(batch).dropna(subset=["match_date", "scored"])
        )
    )
    year_partitions = _DAILY_GOALS_AGG.add(change, new_goals_df)
    affected_keys = checkpoint_for_lookup(new_goals_df.select(*_TEAM_KEY).distinct())
    goals_df = _DAILY_GOALS_AGG.published(
        change, year_partitions, affected_keys
    ).unionByName(new_goals_df)

    # A team has at most one stored and one new row per day, which bounds its window partition.
    cumulative_window = Window.partitionBy(*_TEAM_KEY).orderBy("match_date")
    daily_df = lookup(goals_df, current_offers(offers).dropna(subset=AMOUNTS), ["team"])
    profit_df = add_profit_columns(
        daily_df.withColumn("goals", F.sum("scored").over(cumulative_window)),
        goals="goals",
    )
    sponsorships_df = profit_df.groupBy(*_TEAM_KEY).agg(
        max_by("goals", "match_date").alias("goals"),
        max_by("net_profit", "match_date").alias("net_profit"),
        F.min(when(col("net_profit") >= 0, col("match_date"))).alias("break_even_date"),
    )
    _BREAK_EVEN_AGG.revise(change, sponsorships_df)


def track_break_even(
    warehouse: Warehouse,
    matches: DataFrame,
    offers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each sponsorship's net profit and break-even date in the ``break_even`` table."""
    process_batch = partial(_update_break_even, offers=offers)
    return start_job(warehouse, "break_even", matches, process_batch, every)


def read_break_even(warehouse: Warehouse) -> DataFrame:
    """Return the sponsorship results last committed by ``track_break_even``."""
    return _BREAK_EVEN_AGG.read(warehouse.begin()).drop("revision")
