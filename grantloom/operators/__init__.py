"""DataFrame operators that Spark lacks, or whose built-in equivalents do not handle heavily skewed keys."""
