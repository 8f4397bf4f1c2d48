"""Table schemas and key columns."""

LEAGUE = "LEAGUE"
INVEST = "INVEST"

MATCH_KEY = ("season", "match_date", "home_team", "away_team")
HALF_SCORES = ("half_score_home", "half_score_away")
FINAL_SCORES = ("final_score_home", "final_score_away")
SCORES = HALF_SCORES + FINAL_SCORES

OFFER_KEY = ("team",)
AMOUNTS = ("profit", "investment")

MATCH_KEY_TYPES = "season string, match_date date, home_team string, away_team string"
SCORE_TYPES = ", ".join(f"{score} int" for score in SCORES)

WORKBOOK_FILES = (
    "file_id bigint, file_path string, modified_at timestamp, content binary"
)
OFFER_FILES = "file_id bigint, file_path string, modified_at timestamp, content string"
SHEET_ROWS = (
    "row_id bigint, received_at timestamp, workbook string, sheet string, round_text string, "
    "date_text string, team_1 string, ft string, ht string, team_2 string, notes string"
)
LAKE_DOCS = "id bigint, id_file string, document string, timestamp_inserted timestamp, model string"
LEAGUE_MATCHES = f"id bigint, {MATCH_KEY_TYPES}, {SCORE_TYPES}"
TEAM_OFFERS = "id bigint, team string, profit decimal(18,2), investment decimal(18,2)"
SEASON_REQUESTS = "request_id bigint, requested_at timestamp, season string"
STANDINGS = (
    "season string, team string, total_points int, games_played int, goals_against int, "
    "draws int, wins int, losses int, goals_favor int, win_ratio decimal(18,2)"
)
