"""Domain-agnostic DataFrame operators for panel data (entities observed over multiple periods)."""
