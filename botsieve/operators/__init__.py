"""DataFrame -> DataFrame operators: profiles, rules, category sets, windows, registry merges."""
