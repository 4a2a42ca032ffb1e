"""Analyses implemented as DataFrame transformations.

Parameter names indicate the expected grain: `games` has one row per game, `sides` one per game
and player, and `stats` one per human player. `bots`, `suspects` and `confirmed` hold distinct
usernames in a `player` column.
"""
