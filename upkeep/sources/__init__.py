"""sources of the upkeep package."""
