"""Queries bound to the review tables: each takes a session and a folder."""
