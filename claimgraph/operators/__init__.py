"""DataFrame-to-DataFrame operators: graph construction, filters, profiles, reports and traversals."""
