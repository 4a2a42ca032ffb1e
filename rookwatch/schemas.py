"""DDL schemas for the input tables and all batch job output tables."""

GAMES_SCHEMA = """
    game_id string, event string, started_at timestamp, white string, black string, result string,
    white_elo int, black_elo int, white_rating_diff int, black_rating_diff int,
    white_title string, black_title string, base_seconds int, increment_seconds int,
    eco string, termination string, movetext string, stored_at timestamp"""
PGN_FILES_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp, content string"
)
LOOKUP_REPLIES_SCHEMA = (
    "reply_id bigint, fetched_at timestamp, http_status int, body string"
)
WATCHLIST_SCHEMA = "player string, list_name string, added_at timestamp"

PARSED_GAMES_SCHEMA = f"{GAMES_SCHEMA}, winner string"
PLAYER_NAMES_SCHEMA = "player string"
HISTORIES_SCHEMA = (
    "player string, game_ids array<string>, opponents array<string>, results array<int>"
)
HISTORY_PAGES_SCHEMA = HISTORIES_SCHEMA.replace(
    "player string", "player string, page bigint"
)
PLAYER_STATS_SCHEMA = """
    player string, games_played bigint, win_rate double, avg_elo double, avg_opponent_elo double,
    elo_gain bigint"""
PLAYER_TOTALS_SCHEMA = """
    player string, games_played bigint, wins bigint, elo_sum bigint, elo_count bigint,
    opponent_elo_sum bigint, opponent_elo_count bigint, gain_sum bigint, gain_count bigint"""
PLAYER_MOVE_TIMES_SCHEMA = (
    "player string, game_id string, side string, mean double, stddev double"
)
ACCURACY_SCHEMA = """
    moves bigint, mean_loss double, flawless_share double, total_loss bigint,
    flawless_moves bigint"""

TABLE_SCHEMAS = {
    "games": GAMES_SCHEMA,
    "pgn_files": PGN_FILES_SCHEMA,
    "lookup_replies": LOOKUP_REPLIES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "histories": HISTORIES_SCHEMA,
    "history_pages": HISTORY_PAGES_SCHEMA,
    "bots": PLAYER_NAMES_SCHEMA,
    "player_stats": PLAYER_STATS_SCHEMA,
    "band_summary": """
        band string, metric string, n bigint, p50 double, p75 double, max double, mean double,
        stddev double""",
    "flagged_players": f"{PLAYER_STATS_SCHEMA}, place bigint",
    "suspects": "player string, by_stats boolean, by_infraction boolean",
    "lookup_batches": "batch_size int, batch bigint, n int, body string",
    "confirmed": PLAYER_NAMES_SCHEMA,
    "bot_histories": HISTORIES_SCHEMA,
    "human_histories": HISTORIES_SCHEMA,
    "bot_history_pages": HISTORY_PAGES_SCHEMA,
    "human_history_pages": HISTORY_PAGES_SCHEMA,
    "bot_move_times": """
        player string, game_id string, side string, base_seconds int, white_mean double,
        white_stddev double, black_mean double, black_stddev double""",
    "confirmed_move_times": PLAYER_MOVE_TIMES_SCHEMA,
    "other_move_times": PLAYER_MOVE_TIMES_SCHEMA,
    "cohort_summary": """
        cohort string, metric string, players bigint, n bigint, p25 double, p50 double, p75 double,
        mean double, stddev double""",
    "elo_distribution": "elo bigint, players bigint, place bigint",
    "top_infraction_controls": "base_seconds int, rules_infraction bigint, place int",
    "cohort_tests": """
        metric string, n_other bigint, n_confirmed bigint, dof bigint, t double, p_value double,
        p_less double, significant boolean""",
    "verdicts": """
        player string, verdict string, games_played bigint, win_rate double, elo_gain bigint,
        timed_games bigint, avg_move_stddev double""",
    "rejected_records": """
        record_md5 string, game_id string, reason string, dropped bigint,
        first_received_at timestamp, record string""",
    "quarantined_games": f"{GAMES_SCHEMA}, problems array<string>",
    "clean_games": GAMES_SCHEMA,
    "opening_book": """
        line string, half_moves int, games bigint, white_wins bigint, black_wins bigint,
        draws bigint, share double""",
    "book_exits": "game_id string, book_half_moves int",
    "game_accuracy": f"game_id string, side string, player string, {ACCURACY_SCHEMA}",
    "player_accuracy": f"player string, cohort string, games bigint, {ACCURACY_SCHEMA}",
    "cohort_accuracy": f"cohort string, players bigint, {ACCURACY_SCHEMA}",
    "suspect_games": "game_id string, record string",
}
