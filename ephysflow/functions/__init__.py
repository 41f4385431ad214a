"""Column expressions shared by the jobs: session names, paths, globs, probes."""
