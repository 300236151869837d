"""Apply grant and revoke requests, in order and exactly once, to Spark tables or the source database."""
