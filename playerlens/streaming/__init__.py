"""Streaming jobs over the raw event feed: landing with upserts, and day,
player and brand totals kept current under late and corrected events."""
