"""Codes and limits defined by the game."""

SOLO_LADDER = "RANKED_SOLO_5x5"
RANKED_SOLO_QUEUE = 420

# The 5v5 mode: name, roster sizes, team ids and positions.
CLASSIC_MODE = "CLASSIC"
TEAM_SIZE = 5
FULL_ROSTER = 10
FIRST_TEAM = 100
SECOND_TEAM = 200
POSITIONS = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")

# Participants are numbered from 1. This is the maximum across all game modes.
MAX_PARTICIPANTS = 16

OBJECTIVES = ("baron", "dragon", "tower")

# The account id shared by all bots.
BOT = "BOT"

# Shorter matches were abandoned; longer durations were recorded in milliseconds.
MIN_GAME_SECONDS = 300
MAX_GAME_SECONDS = 7200
