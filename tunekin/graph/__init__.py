"""Algorithms on the user-track rating graph. Iterative algorithms checkpoint after every pass."""
