"""DataFrame-in, DataFrame-out operators: identity resolution, survivorship,
nesting, graph walks, pair generation, profiling and history keeping."""
