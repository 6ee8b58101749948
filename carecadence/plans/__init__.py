"""The model graph, loads, builds and the job entry points."""
