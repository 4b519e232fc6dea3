"""Readers for landing zone data: feed tables, raw API pages, score files and CSV reports."""
