"""Alternative selection methods: rank cutoffs, the price-profit frontier and a fixed budget."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchline.functions.amounts import TOTAL_DECIMAL_TYPE
from touchline.functions.football import QUALIFYING_PLACES
from touchline.operators.lineage import checkpoint
from touchline.operators.ordered import (
    first_row_per_group,
    sort_within_groups,
    running_max,
    top_n_per_group,
)
from touchline.plans.league.ranking import season_rank, top_ranked_teams
from touchline.plans.league.standings import season_totals
from touchline.plans.sponsorship.returns import (
    profit_sort_order,
    calculate_returns,
    get_top_ranked_returns,
)

SEASON_BUDGET = Decimal("250000.00")


def cutoff_sensitivity(
    matches: DataFrame, offers: DataFrame, widest: int = 20
) -> DataFrame:
    """Summarise the picks and their net profit for each rank cutoff and selection strategy.

    ``profit_first`` follows ``best_investment`` and ``rank_first`` follows
    ``best_qualifier``. Instead of repeating the selection for every cutoff up to ``widest``, this
    computes the range of cutoffs for which each team is the pick: from its own rank until a more
    profitable team qualifies.
    """
    totals = checkpoint(season_totals(matches))
    profit_leaders = first_row_per_group(
        calculate_returns(totals, offers), ["season"], profit_sort_order()
    )
    candidates = calculate_returns(top_ranked_teams(totals, widest), offers)
    higher_profit_window = (
        Window.partitionBy("season")
        .orderBy(*profit_sort_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exclusive_end = coalesce(
        F.min("season_rank").over(higher_profit_window), lit(widest + 1)
    )
    picks = (
        candidates.withColumn("last_cutoff", exclusive_end - 1)
        .where(col("season_rank") <= col("last_cutoff"))
        .join(profit_leaders.select("season", col("team").alias("leader")), "season")
    )

    def explode_cutoffs(
        df: DataFrame, first: Column, last: Column, strategies: Column
    ) -> DataFrame:
        cutoffs = sequence(first.cast("int"), last.cast("int"))
        by_cutoff = df.withColumn("max_rank", explode(cutoffs))
        return by_cutoff.withColumn("strategy", explode(strategies))

    all_strategies = lit(["profit_first", "rank_first"])
    pick_strategies = when(col("team") == col("leader"), all_strategies).otherwise(
        lit(["rank_first"])
    )
    picks_by_cutoff = explode_cutoffs(
        picks, col("season_rank"), col("last_cutoff"), pick_strategies
    )
    # Add a null-team row per cutoff and strategy so that groups with no picks stay in the result.
    placeholders = explode_cutoffs(
        matches.sparkSession.range(1).drop("id"), lit(1), lit(widest), all_strategies
    )
    net_profit = col("net_profit")
    return (
        picks_by_cutoff.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("max_rank", "strategy")
        .agg(
            count("team").alias("n_picks"),
            count_distinct("team").alias("n_teams"),
            (count("team") - count(net_profit)).alias("n_unknown"),
            count_if(net_profit < 0).alias("n_losses"),
            zeroifnull(F.sum(net_profit))
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("total_net_profit"),
        )
    )


def pick_margins(
    matches: DataFrame, offers: DataFrame, max_rank: int = QUALIFYING_PLACES
) -> DataFrame:
    """Compute the profit and points margins of each season's best investment.

    The margins show how sensitive the pick is to a data correction. ``profit_lead`` is the margin
    over the next most profitable team, and ``points_lead`` over the highest-ranked team that did
    not qualify. Either is null if there is no such team.
    """
    totals = checkpoint(season_totals(matches))
    top_earners = top_n_per_group(
        calculate_returns(totals, offers), ["season"], profit_sort_order(), 2, "rn"
    )
    top_ranked = top_ranked_teams(totals, max_rank + 1)
    is_qualified = col("season_rank") <= max_rank
    picks = top_earners.where("rn = 1").join(
        top_ranked.where(is_qualified).select("season", "team", "season_rank"),
        ["season", "team"],
    )
    runners_up = top_earners.where("rn = 2").selectExpr(
        "season", "team AS runner_up", "net_profit AS next"
    )
    non_qualifiers = top_ranked.where(~is_qualified).selectExpr(
        "season", "total_points AS outside"
    )
    return (
        picks.join(runners_up, "season", "left")
        .join(non_qualifiers, "season", "left")
        .selectExpr(
            "season",
            "team",
            "season_rank",
            "net_profit",
            "runner_up",
            "net_profit - next AS profit_lead",
            "total_points - outside AS points_lead",
        )
    )


def offer_frontier(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each season's Pareto frontier of sponsorships by price and net profit.

    In ascending price order, an offer is non-dominated if it equals the running best: the highest
    net profit at the lowest price.
    """
    candidates = (
        calculate_returns(season_rank(matches), offers)
        .where(col("net_profit").isNotNull())
        .select("season", "team", "season_rank", "investment", "net_profit")
    )
    objective = struct("net_profit", (-col("investment")).alias("saving"))
    by_price = sort_within_groups(
        candidates, ["season"], ["investment", *profit_sort_order()]
    )
    return (
        by_price.scan(best=running_max(objective))
        .rows.where(col("best") == objective)
        .drop("best")
    )


def budget_portfolio(
    matches: DataFrame, offers: DataFrame, budget: Decimal = SEASON_BUDGET
) -> DataFrame:
    """Select each season's set of profitable qualifiers that maximises net profit within a budget.

    Seven qualifiers give at most 127 subsets, so the search is exhaustive. Each subset is a bitmask
    in which better-ranked teams have higher bits, so the larger mask breaks a tie on both profit
    and cost.
    """
    candidate_fields = ("season_rank", "team", "investment", "net_profit")
    season_candidates = (
        get_top_ranked_returns(matches, offers, QUALIFYING_PLACES)
        .where(col("net_profit") > 0)
        .groupBy("season")
        .agg(
            sort_array(collect_list(struct(*candidate_fields)), asc=False).alias(
                "candidates"
            )
        )
    )

    def select_subset(mask: Column) -> Column:
        return F.filter("candidates", lambda _, bit: bit_get(mask, bit) == 1)

    def sum_subset(mask: Column, field: str) -> Column:
        zero = lit(0).cast(TOTAL_DECIMAL_TYPE)
        return aggregate(select_subset(mask), zero, lambda acc, team: acc + team[field])

    def score_subset(mask: Column) -> Column:
        net_profit = sum_subset(mask, "net_profit")
        negated_cost = -sum_subset(mask, "investment")
        return struct(
            net_profit.alias("earned"), negated_cost.alias("saved"), mask.alias("mask")
        )

    masks = sequence(lit(1), expr("shiftleft(1, size(candidates)) - 1"))
    feasible_masks = F.filter(
        masks, lambda mask: sum_subset(mask, "investment") <= lit(budget)
    )
    portfolios = season_candidates.select(
        "*", inline(array(array_max(transform(feasible_masks, score_subset))))
    )
    return portfolios.select(
        "season", "earned", "saved", inline(select_subset(col("mask")))
    ).select(
        "season",
        "team",
        "season_rank",
        "investment",
        "net_profit",
        (-col("saved")).alias("portfolio_investment"),
        col("earned").alias("portfolio_net_profit"),
    )
