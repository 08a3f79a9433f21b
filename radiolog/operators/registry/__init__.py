"""User registry operators: downloaded snapshots, version history and resolving radio ids to users."""
