"""operators of the upkeep package."""
