"""Schema-generic DataFrame operators: ranking, cleaning, profiling, statistics, feature state,
models and evaluation."""
