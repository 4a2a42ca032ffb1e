"""Structured Streaming jobs that update results as games, archives and replies arrive.

Each `start_...` function stores its tables and checkpoint under one output directory and resumes
from there. By default it processes the available data and stops; with a trigger interval in
`every` it keeps running.
"""
