"""DataFrame operators: normalising, summarising, ranking, series, quality, landing and upserts."""
