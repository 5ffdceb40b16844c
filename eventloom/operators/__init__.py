"""DataFrame operators for keyed records: filters, branches, running and final
aggregates, as-of lookups, interval joins and time windows."""
