"""DataFrame operators: filters, lookup joins, aggregates, pivots and series."""
