"""DataFrame-to-DataFrame steps: preparation, scoring, publishing, reports and diagnostics."""
