"""Call feed operators: response decoding, call deduplication and feed quality metrics."""
