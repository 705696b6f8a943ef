"""Domain plans: Silver builders, analytical reports, quality rules,
expectations, profiling and models, all as DataFrame plans."""
