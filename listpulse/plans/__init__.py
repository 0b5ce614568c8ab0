"""Plans: gauge samples, the family catalog, snapshots, guarded scrapes and exposition text."""
