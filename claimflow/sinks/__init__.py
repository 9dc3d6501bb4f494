"""Table writers: partitioned loads, snapshots, append-only bronze and upserts."""
