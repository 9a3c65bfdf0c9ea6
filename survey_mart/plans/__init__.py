"""Plans: the model loads, data-quality checks, reports, feed accounting and whole runs."""
