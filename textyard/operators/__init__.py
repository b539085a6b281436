"""DataFrame -> DataFrame operators: counts, means, rankings, profiles, records, versions, sketches."""
