"""House sales jobs: data profiling and price modelling."""
