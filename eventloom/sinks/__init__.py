"""Writers: keyed feeds, routed outputs, fan-out and JSON records."""
