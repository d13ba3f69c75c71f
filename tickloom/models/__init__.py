"""Statistical and machine learning models for ticks, bars and symbols."""
