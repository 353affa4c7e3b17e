"""DataFrame-to-DataFrame transforms: columns, filters, widening, joins, reports, models."""
