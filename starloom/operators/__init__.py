"""DataFrame operators: gates, filters, reports, surrogate keys and analytics."""
