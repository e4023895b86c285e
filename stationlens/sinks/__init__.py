"""Writers for curated tables, exports and archive layouts."""
