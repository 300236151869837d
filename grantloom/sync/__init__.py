"""Full, resumable and incremental syncs of systems' access data into snapshots."""
