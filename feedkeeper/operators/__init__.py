"""DataFrame -> DataFrame operators: cleansing, statistics, ledgers, liveness."""
