"""DataFrame-to-DataFrame operators: validation, keyed writes, ordered carries and reports."""
