"""streaming of the upkeep package."""
