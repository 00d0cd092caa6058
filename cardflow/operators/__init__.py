"""DataFrame operators: silver routing, report aggregations, rate resolution
and as-of pricing, bucketed neighbour lookups, graph components and the fraud
model.  They take and return DataFrames and do no I/O."""
