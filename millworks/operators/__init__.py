"""Generic table operators: cleanup, joins, aggregates, reshaping, windows, sets and ordering."""
