"""Models trained on messages: topics, lemmas, reply probability, emoji tastes, segments, trends."""
