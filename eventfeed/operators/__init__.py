"""DataFrame operators: routing, parsing, app events, the single-pass feed, rejects, checked joins."""
