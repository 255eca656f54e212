"""DataFrame-to-DataFrame operators: cleaning, quality rules, staging, profiling, analyses."""
