"""Writing the season store, snapshots and exports."""
