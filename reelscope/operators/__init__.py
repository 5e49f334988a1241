"""DataFrame operators: splits, profiles, segments, factorisation and more."""
