"""DataFrame operators: parsing, sums, orderings, rankings and reports."""
