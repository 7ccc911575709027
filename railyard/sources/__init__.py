"""Readers for the feed, the lake, the topic and the warehouse tables."""
