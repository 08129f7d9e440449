"""DataFrame-to-DataFrame operators: staging, dimensions, history, facts, marts, controls, analytics."""
