"""functions of the upkeep package."""
