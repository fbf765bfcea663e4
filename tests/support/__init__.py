"""Test helpers: row builders, result comparisons, and slow but simple reference implementations of complex operators."""
