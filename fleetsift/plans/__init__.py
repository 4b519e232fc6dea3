"""Restartable jobs that read the feeds and maintain the warehouse."""
