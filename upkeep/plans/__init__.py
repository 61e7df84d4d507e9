"""plans of the upkeep package."""
