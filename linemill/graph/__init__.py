"""Graph algorithms over a directed edge list with the columns `src` and `dst`."""
