"""DataFrame operators that need no fitted effect model: data preparation, profiling, curves and statistical tests."""
