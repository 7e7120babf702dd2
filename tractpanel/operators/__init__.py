"""DataFrame operators: cells, geography, the measure engine, inflation and area roll-ups."""
