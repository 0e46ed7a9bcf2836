"""DataFrame -> DataFrame operators, partitioned by symbol."""
