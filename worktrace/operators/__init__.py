"""DataFrame-to-DataFrame operators: the idle scan, layouts, reports, rankings, words, records."""
