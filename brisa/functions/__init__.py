"""Column functions: text clean-up, arithmetic helpers and calendar parts."""
