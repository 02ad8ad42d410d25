"""Data-quality controls: registry, rules, scoring, issues, counts and assertions."""
