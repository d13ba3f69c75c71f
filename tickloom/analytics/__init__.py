"""Market analytics over silver ticks and gold bars."""
