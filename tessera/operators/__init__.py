"""Generic DataFrame operators: reductions, ranks, histograms, joins, models."""
