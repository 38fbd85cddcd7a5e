"""DataFrame operators: cleaning, encoding, history, profiling, transforms, neighbours, learners."""
